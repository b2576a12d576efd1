-- The capacity of each package text.
SELECT package, count(*) AS row_count, capacity_litres FROM classified_products GROUP BY ALL
