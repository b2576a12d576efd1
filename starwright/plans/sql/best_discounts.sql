-- The highest percent among the rules that each invoice qualifies for.
SELECT invoice_id, max(rule_percent) AS best_percent
FROM qualifying_days
GROUP BY invoice_id
