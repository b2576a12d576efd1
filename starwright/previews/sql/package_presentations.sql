-- The presentation of each package text.
SELECT package, count(*) AS row_count, presentation FROM classified_products GROUP BY ALL
