-- The category of each description.
SELECT detail, count(*) AS row_count, category FROM classified_products GROUP BY ALL
