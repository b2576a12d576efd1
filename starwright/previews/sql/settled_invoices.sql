-- Invoice amounts in cents; null where one does not fit the fact's columns.
SELECT invoice_id, TRY_CAST(round(gross, 2) AS DECIMAL(12, 2)) AS invoice_gross,
       TRY_CAST(round(discount, 2) AS DECIMAL(12, 2)) AS invoice_discount,
       TRY_CAST(round(gross - discount, 2) AS DECIMAL(12, 2)) AS invoice_net
FROM (SELECT invoice_id, invoice_gross AS gross,
             invoice_gross * coalesce(best_percent, 0) * 0.01 AS discount
      FROM invoice_percents)
