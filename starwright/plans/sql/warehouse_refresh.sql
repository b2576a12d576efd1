-- What a full load stores in each of the eight tables.
SELECT table_name, row_count, row_count AS distinct_keys, 0::BIGINT AS orphan_rows,
       unknown_rows::BIGINT AS unknown_rows, quantity_total::BIGINT AS quantity_total
FROM (
    SELECT 'dim_' || geo_role || '_geo', count(*), 1, NULL FROM dim_geography GROUP BY geo_role
    UNION ALL SELECT 'dim_date', count(*), 0, NULL FROM dim_date
    UNION ALL SELECT 'dim_product', count(*), 0, NULL FROM dim_product
    UNION ALL SELECT 'dim_employee', count(*), 1, NULL FROM dim_employee
    UNION ALL SELECT 'dim_customer', count(*) + 1, count(*) + 1 - count(city), NULL
              FROM customer_homes
    UNION ALL SELECT 'fact_inventory', count(*), 0, coalesce(sum(stock_quantity), 0)
              FROM inventory_star
    UNION ALL SELECT 'fact_sales', count(*),
                     count(*) FILTER (NOT has_place OR employee_id = 'Unknown'),
                     coalesce(sum(units), 0) FROM sales_star
) measured(table_name, row_count, unknown_rows, quantity_total)
