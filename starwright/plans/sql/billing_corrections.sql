-- The staged lines of pulled invoices against the lines of their latest pulls, per month.
WITH latest AS (
    SELECT upper(rtrim(invoice_id, ' ')) AS invoice, sale_time::DATE AS sale_date, quantity AS units
    FROM billing_extract
    WHERE invoice_id IS NOT NULL
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY invoice)
), changes AS (
    SELECT sale_date, units, 1::BIGINT AS sign FROM latest
    UNION ALL
    SELECT sale_date, units, -1 FROM typed_sales SEMI JOIN latest USING (invoice)
)
SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       count(*) FILTER (sign < 0) AS lines_withdrawn, count(*) FILTER (sign > 0) AS lines_added,
       coalesce(sum(sign * units), 0)::BIGINT AS units_change
FROM changes
GROUP BY 1, 2
