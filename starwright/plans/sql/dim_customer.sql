-- One row per customer record and place in its town, numbered in order, and the unknown member.
SELECT row_number() OVER (ORDER BY customer_id, full_name, birth_date NULLS FIRST, customer_type,
                                   h.city NULLS FIRST, h.state, h.postal_code, h.region)
                                       AS customer_key,
       customer_id, full_name, birth_date, customer_type,
       coalesce(h.city, 'Unknown') AS city, coalesce(h.state, 'Unknown') AS state,
       coalesce(h.postal_code, 'Unknown') AS postal_code, coalesce(h.region, 'Unknown') AS region
FROM customer_homes h
UNION ALL
SELECT -1, 'Unknown', 'Unknown', NULL, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown'
