-- The inventory fact with its product's attributes.
SELECT s.stock_date, year(s.stock_date)::INTEGER AS year, month(s.stock_date)::INTEGER AS month,
       s.product AS product_id, p.category, p.container, s.stock_quantity
FROM typed_stock s
JOIN listed_products p ON p.product = s.product
WHERE year(s.stock_date) BETWEEN 2002 AND 2009 AND s.stock_quantity IS NOT NULL
