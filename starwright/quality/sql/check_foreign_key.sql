-- Staged ids and days that have no parent.
SELECT link_name, key_value, count(*) AS row_count
FROM (
    SELECT 'sales_product', product FROM typed_sales ANTI JOIN listed_products USING (product)
    UNION ALL SELECT 'stock_product', product
              FROM typed_stock ANTI JOIN listed_products USING (product)
    UNION ALL SELECT 'price_product', product
              FROM typed_prices ANTI JOIN listed_products USING (product)
    UNION ALL SELECT 'sales_customer', buyer FROM typed_sales
              ANTI JOIN customer_sale_places c ON c.customer_id = buyer
    UNION ALL SELECT 'sales_employee', seller
              FROM typed_sales ANTI JOIN listed_employees USING (seller)
    UNION ALL SELECT 'sales_date', sale_date::VARCHAR FROM typed_sales
              WHERE year(sale_date) NOT BETWEEN 2002 AND 2009
    UNION ALL SELECT 'stock_date', stock_date::VARCHAR FROM typed_stock
              WHERE year(stock_date) NOT BETWEEN 2002 AND 2009
) orphans(link_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY link_name, key_value
