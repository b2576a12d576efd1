-- The raw sales lines once each pulled invoice is replaced by its latest pull.
SELECT invoice_id, sale_time, customer_id, employee_id, product_id, quantity, region
FROM typed_sales s
WHERE invoice IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM billing_extract e WHERE upper(rtrim(e.invoice_id, ' ')) = s.invoice)
UNION ALL
SELECT invoice_id, sale_time::VARCHAR, customer_id, employee_id, product_id, quantity::VARCHAR,
       region
FROM billing_extract
WHERE invoice_id IS NOT NULL
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY upper(rtrim(invoice_id, ' ')))
