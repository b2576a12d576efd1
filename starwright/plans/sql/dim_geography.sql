-- The places, numbered in order, and the unknown place, in both of their roles.
SELECT unnest(['customer', 'sale']) AS geo_role, *
FROM (
    SELECT *, false AS is_unknown,
           row_number() OVER (ORDER BY city, state, postal_code, region) AS geo_key
    FROM distinct_places
    UNION ALL
    SELECT 'Unknown', 'Unknown', 'Unknown', 'Unknown', true, -1
)
