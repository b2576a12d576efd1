-- The diet flag of each description.
SELECT detail, count(*) AS row_count, is_diet FROM classified_products GROUP BY ALL
