-- Each day of an invoice with the different rules that it meets.
SELECT DISTINCT invoice_id, sale_date, invoice_gross, valid_from, valid_to, min_gross, rule_percent
FROM (SELECT DISTINCT invoice AS invoice_id, sale_date FROM priced_sales)
JOIN invoice_totals USING (invoice_id)
JOIN typed_rules ON sale_date BETWEEN valid_from AND valid_to AND invoice_gross >= min_gross
