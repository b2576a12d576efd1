-- The inventory fact with business ids, without its running key, whose order is open.
SELECT strftime(stock_date, '%Y%m%d')::INTEGER AS date_key, product_id, stock_quantity
FROM inventory_star
