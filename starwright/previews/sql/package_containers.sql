-- The container of each package text.
SELECT package, count(*) AS row_count, container FROM classified_products GROUP BY ALL
