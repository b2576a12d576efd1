-- Products that occur more than once on an invoice.
SELECT invoice AS invoice_id, product AS product_id, count(*) AS row_count,
       count(DISTINCT (sale_time, customer_id, employee_id, quantity, region)) AS versions,
       CASE WHEN versions = 1 THEN 'copies' ELSE 'conflict' END AS kind
FROM typed_sales
WHERE invoice IS NOT NULL AND product IS NOT NULL
GROUP BY invoice, product
HAVING count(*) > 1
