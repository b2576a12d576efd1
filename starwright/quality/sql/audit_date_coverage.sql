-- The days that each fact covers.
WITH spans(fact_name, first_date, last_date, covered_days) AS (
    SELECT 'fact_sales', min(sale_date), max(sale_date), count(DISTINCT sale_date) FROM sales_star
    UNION ALL
    SELECT 'fact_inventory', min(stock_date), max(stock_date), count(DISTINCT stock_date)
    FROM inventory_star
)
SELECT *, coalesce(last_date - first_date + 1 - covered_days, 0) AS missing_days,
       (SELECT count(first_date) = 2 AND max(first_date) <= min(last_date) FROM spans)
                   AS ranges_overlap,
       (SELECT count(*) FROM (SELECT sale_date FROM sales_star
                              INTERSECT SELECT stock_date FROM inventory_star)) AS shared_days
FROM spans
