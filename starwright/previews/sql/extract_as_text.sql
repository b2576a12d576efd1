-- The billing extract with every column as text.
SELECT * REPLACE (row_id::VARCHAR AS row_id, quantity::VARCHAR AS quantity,
                  strftime(extracted_at, '%Y-%m-%d %H:%M:%S') AS extracted_at,
                  strftime(sale_time, '%Y-%m-%d %H:%M:%S') AS sale_time)
FROM billing_extract
