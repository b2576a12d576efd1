-- Totals and best discounts: staged invoices that no pull touches, and each latest pull repriced.
WITH pulled AS (
    SELECT row_id, upper(rtrim(invoice_id, ' ')) AS invoice,
           upper(rtrim(product_id, ' ')) AS product,
           sale_time::DATE AS sale_date, quantity
    FROM billing_extract
    WHERE invoice_id IS NOT NULL
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY invoice)
), repriced AS (
    SELECT invoice, count(*) AS line_count, sum(quantity::DECIMAL(19, 0) * unit_price) AS gross,
           list(DISTINCT sale_date) AS days
    FROM (SELECT * FROM pulled JOIN typed_prices USING (product)
          WHERE price_date <= sale_date
          QUALIFY price_date = max(price_date) OVER (PARTITION BY row_id))
    GROUP BY invoice
)
SELECT invoice_id, 'kept' AS status, line_count, invoice_gross, best_percent
FROM invoice_percents
WHERE invoice_id NOT IN (SELECT invoice FROM pulled)
UNION ALL
SELECT invoice, CASE WHEN invoice IN (SELECT invoice FROM typed_sales) THEN 'replaced'
           ELSE 'added' END,
       line_count, gross, max(rule_percent)
FROM (SELECT *, unnest(days) AS sale_date FROM repriced)
LEFT JOIN typed_rules ON gross >= min_gross AND sale_date BETWEEN valid_from AND valid_to
GROUP BY invoice, line_count, gross
