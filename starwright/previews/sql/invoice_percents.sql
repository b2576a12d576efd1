-- Every identified invoice with its best percent, if any.
SELECT * FROM invoice_totals LEFT JOIN best_discounts USING (invoice_id)
WHERE invoice_id IS NOT NULL
