-- The staged and the extracted sales lines as text.
SELECT 'staged' AS origin, * FROM raw_sales
UNION ALL
SELECT source_db, invoice_id, sale_time, customer_id, employee_id, product_id, quantity, region
FROM extract_as_text
