-- Runs of counted days without stock.
SELECT product_id, min(stock_date) AS start_date, max(stock_date) AS last_date,
       count(*) AS counted_days,
       last(next_date ORDER BY stock_date) AS restocked_date,
       (restocked_date - start_date)::INTEGER AS days_out
FROM (
    SELECT *, count(*) FILTER (level > 0) OVER history AS spell,
           lead(stock_date) OVER history AS next_date
    FROM (SELECT product_id, stock_date, min(stock_quantity) AS level FROM inventory_star
          GROUP BY ALL)
    WINDOW history AS (PARTITION BY product_id ORDER BY stock_date)
)
WHERE level <= 0
GROUP BY product_id, spell
