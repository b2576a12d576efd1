-- Each product's price periods.
SELECT product AS product_id, price_date AS valid_from,
       lead(price_date) OVER (PARTITION BY product ORDER BY price_date) AS valid_until,
       count(*) AS price_rows, min(unit_price) AS min_price, max(unit_price) AS max_price
FROM typed_prices
WHERE product IS NOT NULL AND price_date IS NOT NULL
GROUP BY product, price_date
