-- What each complete rule was eligible for, won and cost.
SELECT valid_from, valid_to, min_gross, rule_percent, count(invoice_id) AS eligible_invoices,
       count(*) FILTER (wins) AS won_invoices,
       coalesce(sum(invoice_gross) FILTER (wins), 0)::DECIMAL(38, 4) AS won_gross,
       coalesce(sum(round(invoice_gross * rule_percent * 0.01, 2)) FILTER (wins), 0)::DECIMAL(32, 2)
           AS discount_cost
FROM (SELECT DISTINCT * EXCLUDE (written) FROM typed_rules
      WHERE COLUMNS(* EXCLUDE (written)) IS NOT NULL)
LEFT JOIN (
    SELECT *, 1 = row_number() OVER (PARTITION BY invoice_id
                                     ORDER BY rule_percent DESC, min_gross, valid_from, valid_to)
                                         AS wins
    FROM eligible_discounts
) USING (valid_from, valid_to, min_gross, rule_percent)
GROUP BY valid_from, valid_to, min_gross, rule_percent
