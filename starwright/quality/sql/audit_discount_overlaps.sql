-- Each usable rule against all the others.
WITH usable AS (
    SELECT valid_from, valid_to, min_gross, rule_percent, count(*) AS copies
    FROM typed_rules
    WHERE valid_from <= valid_to AND min_gross IS NOT NULL AND rule_percent IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) - 1 FROM usable o
        WHERE o.valid_from <= r.valid_to AND r.valid_from <= o.valid_to) AS overlapping_rules,
       EXISTS (SELECT 1 FROM usable o
               WHERE o.valid_from <= r.valid_from AND o.valid_to >= r.valid_to
                 AND o.min_gross <= r.min_gross AND o.rule_percent > r.rule_percent) AS is_dominated
FROM usable r
