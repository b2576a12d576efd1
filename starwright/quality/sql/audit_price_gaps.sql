-- Products sold with no price in force.
SELECT *, (units::DECIMAL(20, 0) * (SELECT max(unit_price) FROM typed_prices p
                                    WHERE p.product = g.product_id
                                        AND price_date = first_price_date)
          )::DECIMAL(38, 4) AS estimated_amount
FROM (
    SELECT product AS product_id, count(*) AS unpriced_lines,
           coalesce(sum(units), 0)::BIGINT AS units,
           min(sale_date) AS first_date, max(sale_date) AS last_date,
           (SELECT min(price_date) FROM typed_prices p WHERE p.product = s.product)
                       AS first_price_date
    FROM typed_sales s
    WHERE product IS NOT NULL AND sale_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM typed_prices p
          WHERE p.product = s.product AND price_date <= sale_date)
    GROUP BY product
) g
