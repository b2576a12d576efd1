-- The preferred row and place of each customer id.
SELECT upper(rtrim(h.customer_id, ' ')) AS customer_id, full_name, birth_date, customer_type,
       coalesce(h.city, 'Unknown') AS city, coalesce(h.state, 'Unknown') AS state,
       coalesce(h.postal_code, 'Unknown') AS postal_code, coalesce(h.region, 'Unknown') AS region,
       count(*) OVER same_id AS candidates
FROM customer_homes h
WHERE h.customer_id <> ''
WINDOW same_id AS (PARTITION BY upper(rtrim(h.customer_id, ' ')))
QUALIFY 1 = row_number() OVER (
    same_id ORDER BY h.city IS NULL, (upper(h.postal_code) = own_postal_code) IS NOT TRUE,
    customer_type,
                     full_name, birth_date NULLS LAST, h.postal_code, h.region, h.city, h.state)
