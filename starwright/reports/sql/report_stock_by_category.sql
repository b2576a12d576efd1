-- Month-end stock per category.
SELECT year, month, category, sum(level)::BIGINT AS stock_quantity, count(*) AS products
FROM (SELECT year, month, category, product_id,
             first(stock_quantity ORDER BY stock_date DESC, stock_quantity) AS level
      FROM inventory_star GROUP BY ALL)
GROUP BY year, month, category
