-- The exact numbers that the buyer summaries estimate.
SELECT category, period_label, count(*) AS line_count, count(DISTINCT buyer) AS customers
FROM (
    SELECT category, buyer,
           unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'all']) AS period_label
    FROM typed_sales JOIN (SELECT DISTINCT product, category FROM listed_products) USING (product)
    WHERE buyer <> '' AND sale_date IS NOT NULL
)
GROUP BY category, period_label
