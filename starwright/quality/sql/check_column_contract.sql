-- Nulls and values that are too wide, for every required column.
WITH cells(table_name, column_name, text) AS (
    SELECT 'raw_geography', name, text
    FROM raw_geography UNPIVOT INCLUDE NULLS (text FOR name IN (city, state, postal_code, region))
    UNION ALL SELECT 'raw_products', name, text
    FROM raw_products UNPIVOT INCLUDE NULLS (text FOR name IN (product_id, detail, package))
    UNION ALL SELECT 'raw_employees', name, text
    FROM raw_employees UNPIVOT INCLUDE NULLS (text FOR name IN (employee_id, full_name))
    UNION ALL SELECT 'raw_retail', name, text
    FROM raw_retail UNPIVOT INCLUDE NULLS (text FOR name IN (customer_id, full_name))
    UNION ALL SELECT 'raw_wholesale', name, text
    FROM raw_wholesale UNPIVOT INCLUDE NULLS (text FOR name IN (customer_id, company_name))
    UNION ALL SELECT 'raw_sales', 'invoice_id', invoice_id FROM raw_sales
    UNION ALL SELECT 'invoice_totals', 'invoice_gross', trunc(abs(round(invoice_gross, 2)))::VARCHAR
    FROM invoice_totals
), declared(table_name, column_name, declared_width) AS (
    VALUES ('raw_geography', 'city', 100), ('raw_geography', 'state', 100),
           ('raw_geography', 'postal_code', 20), ('raw_geography', 'region', 50),
           ('raw_products', 'product_id', 50), ('raw_products', 'detail', 150),
           ('raw_products', 'package', 50),
           ('raw_employees', 'employee_id', 50), ('raw_employees', 'full_name', 150),
           ('raw_retail', 'customer_id', 50), ('raw_retail', 'full_name', 150),
           ('raw_wholesale', 'customer_id', 50), ('raw_wholesale', 'company_name', 150),
           ('raw_sales', 'invoice_id', 50), ('invoice_totals', 'invoice_gross', 10)
)
SELECT table_name, column_name, declared_width,
       count(c.table_name) - count(width) AS null_rows,
       count(*) FILTER (width > declared_width) AS too_wide_rows, max(width)::INTEGER AS widest
FROM declared LEFT JOIN (SELECT *, length(trim(text, ' ')) AS width
    FROM cells) c USING (table_name, column_name)
GROUP BY table_name, column_name, declared_width
