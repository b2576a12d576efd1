-- Daily units with trailing totals.
WITH daily AS (
    SELECT product, sale_date, sum(units)::BIGINT AS units
    FROM typed_sales
    WHERE product <> '' AND sale_date IS NOT NULL AND units IS NOT NULL
    GROUP BY product, sale_date
)
SELECT d.product AS product_id, d.sale_date, d.units,
       (sum(e.units) FILTER (d.sale_date - e.sale_date < 7))::BIGINT AS units_7d,
       sum(e.units)::BIGINT AS units_28d, count(*) AS active_days_28d
FROM daily d JOIN daily e ON e.product = d.product AND d.sale_date - e.sale_date BETWEEN 0 AND 27
GROUP BY d.product, d.sale_date, d.units
