-- Discount rules with their days and numbers read; `written` is the raw row.
SELECT TRY_CAST(regexp_extract(valid_from, '^ *(\d{4}-\d\d?-\d\d?)( |$)', 1) AS DATE) AS valid_from,
       TRY_CAST(regexp_extract(valid_to, '^ *(\d{4}-\d\d?-\d\d?)( |$)', 1) AS DATE) AS valid_to,
       TRY_CAST(regexp_extract(min_gross, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(12, 4))
           AS min_gross,
       TRY_CAST(regexp_extract("percent", '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(5, 2))
           AS rule_percent,
       d AS written
FROM raw_discounts d
