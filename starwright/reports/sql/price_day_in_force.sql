-- The price date in force for each product and sale day.
SELECT *, (sale_date - price_date)::INTEGER AS age_days
FROM (
    SELECT product AS product_id, sale_date, count(*) AS line_count,
           (SELECT max(p.price_date) FROM typed_prices p
            WHERE p.product = s.product AND p.price_date <= s.sale_date) AS price_date
    FROM typed_sales s
    WHERE product IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY product, sale_date
)
