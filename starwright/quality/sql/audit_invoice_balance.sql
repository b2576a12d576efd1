-- Invoices whose stored amounts do not add up.
SELECT invoice_id, count(*) AS row_count, invoice_gross,
       sum(units::DECIMAL(19, 0) * unit_price)::DECIMAL(34, 2) AS line_total,
       (invoice_gross - line_total)::DECIMAL(34, 2) AS line_gap,
       (invoice_gross - max(invoice_discount) - max(invoice_net))::DECIMAL(12, 2) AS rounding_gap
FROM sales_star
GROUP BY invoice_id, invoice_gross
HAVING line_gap <> 0 OR rounding_gap <> 0
