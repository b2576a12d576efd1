-- The rows in each staging view.
SELECT 'stg_geography' AS view_name, count(*) AS row_count FROM distinct_places
UNION ALL SELECT 'stg_date', count(*) FROM dim_date
UNION ALL SELECT 'stg_product', count(*) FROM listed_products
UNION ALL SELECT 'stg_employee', count(*) FROM listed_employees
UNION ALL SELECT 'stg_customer', count(*) FROM customer_homes
UNION ALL SELECT 'stg_inventory', count(*) FROM inventory_star
UNION ALL SELECT 'stg_sales', count(*) FROM sales_star
