-- The outcome of every staged sales and stock row.
WITH outcomes(source_table, outcome) AS (
    SELECT 'raw_sales', CASE
        WHEN sale_date IS NULL THEN 'no_day'
        WHEN NOT EXISTS (SELECT 1 FROM typed_prices p
            WHERE p.product = s.product AND price_date <= sale_date)
            THEN 'no_price'
        WHEN invoice IS NULL THEN 'no_invoice'
        WHEN product NOT IN (SELECT product FROM listed_products) THEN 'unknown_product'
        WHEN NOT EXISTS (SELECT 1 FROM sales_star f
                         WHERE f.invoice_id = s.invoice AND f.product_id = s.product
                           AND f.sale_date = s.sale_date AND f.units = s.units) THEN 'rejected'
        ELSE 'loaded' END
    FROM typed_sales s
    UNION ALL
    SELECT 'raw_stock', CASE
        WHEN product IS NULL OR product NOT IN (SELECT product FROM listed_products)
            THEN 'unknown_product'
        WHEN year(stock_date) BETWEEN 2002 AND 2009 AND stock_quantity IS NOT NULL THEN 'loaded'
        ELSE 'rejected' END
    FROM typed_stock
), possible(source_table, outcome) AS (
    SELECT 'raw_sales', unnest(['no_day', 'no_price', 'no_invoice', 'unknown_product', 'rejected',
               'loaded'])
    UNION ALL SELECT 'raw_stock', unnest(['unknown_product', 'rejected', 'loaded'])
)
SELECT source_table, outcome, count(o.outcome) AS row_count,
       100 * row_count / nullif(sum(row_count) OVER (PARTITION BY source_table), 0) AS row_percent
FROM possible LEFT JOIN outcomes o USING (source_table, outcome)
GROUP BY source_table, outcome
