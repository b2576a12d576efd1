-- Each product's last count carried to every day, summed per category.
WITH levels AS (
    SELECT category, product_id, stock_date AS counted, min(stock_quantity) AS level,
           lead(stock_date, 1, DATE '9999-12-31')
               OVER (PARTITION BY category, product_id ORDER BY stock_date) AS superseded
    FROM inventory_star
    GROUP BY category, product_id, stock_date
), days AS (
    SELECT stock_date, unnest(categories) AS category
    FROM (SELECT unnest(generate_series(min(counted), max(counted), INTERVAL 1 DAY))::DATE
                     AS stock_date,
                 list(DISTINCT category) AS categories FROM levels)
)
SELECT stock_date, d.category, coalesce(sum(level), 0)::BIGINT AS stock_quantity,
       count(level) AS products,
       count(*) FILTER (counted = stock_date) AS counted_products
FROM days d LEFT JOIN levels l ON l.category = d.category AND counted <= stock_date
    AND stock_date < superseded
GROUP BY stock_date, d.category
