-- Priced lines beside their invoice's gross.
SELECT invoice AS invoice_id, product AS product_id, line_amount,
       sum(line_amount) OVER (PARTITION BY invoice) AS invoice_gross
FROM priced_sales
WHERE invoice IS NOT NULL
