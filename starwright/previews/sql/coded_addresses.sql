-- The addresses of places and customers that have a postal code.
SELECT city, state, postal_code
FROM (SELECT * FROM raw_geography UNION ALL BY NAME SELECT * FROM labelled_customers)
WHERE postal_code IS NOT NULL
