-- The exact line count of every id, which the heavy keys estimate.
SELECT column_name, upper(rtrim(id, ' ')) AS key_value, count(*) AS row_count
FROM raw_sales UNPIVOT (id FOR column_name IN (invoice_id, customer_id, employee_id, product_id))
GROUP BY column_name, key_value
