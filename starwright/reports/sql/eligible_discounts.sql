-- The complete rules that each invoice qualifies for.
SELECT DISTINCT invoice_id, valid_from, valid_to, min_gross, rule_percent, invoice_gross,
       rule_percent = best_percent AS is_best
FROM qualifying_days JOIN best_discounts USING (invoice_id)
WHERE rule_percent IS NOT NULL
