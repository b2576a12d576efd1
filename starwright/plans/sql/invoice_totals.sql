-- Each invoice's priced lines, counted and summed.
SELECT invoice AS invoice_id, count(*) AS line_count, sum(line_amount) AS invoice_gross
FROM priced_sales
GROUP BY invoice
