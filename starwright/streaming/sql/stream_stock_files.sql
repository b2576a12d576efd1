-- The fact rows of each different stock file.
SELECT strftime(stock_date, '%Y%m%d')::INTEGER AS date_key, l.product_id, stock_quantity
FROM (SELECT * FROM delivered_stock QUALIFY file_name = min(file_name) OVER (PARTITION BY digest)) l
JOIN listed_products p ON p.product = l.product_id
WHERE is_sound
