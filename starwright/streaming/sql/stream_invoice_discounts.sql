-- Every invoice with its discount and net in cents.
SELECT invoice_id, line_count, invoice_gross, rate AS best_percent,
       round(invoice_gross * rate * 0.01, 2)::DECIMAL(22, 2) AS invoice_discount,
       round(invoice_gross - invoice_gross * rate * 0.01, 2)::DECIMAL(22, 2) AS invoice_net
FROM (SELECT *, coalesce(best_percent, 0)::DECIMAL(5, 2) AS rate FROM invoice_percents)
