-- A row count and a control total for each auxiliary sales table.
SELECT 'priced_lines' AS table_name, count(*) AS row_count,
       coalesce(sum(line_amount), 0)::DECIMAL(38, 4) AS control_total
FROM priced_lines
UNION ALL
SELECT 'invoice_totals', count(*), coalesce(sum(invoice_gross), 0)::DECIMAL(38, 4)
FROM invoice_totals
UNION ALL
SELECT 'best_discounts', count(*), coalesce(sum(best_percent), 0)::DECIMAL(38, 4)
FROM best_discounts
