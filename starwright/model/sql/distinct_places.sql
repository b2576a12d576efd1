-- Complete places, cleaned, in their smallest spelling.
SELECT *
FROM (SELECT left(trim(city, ' '), 100) AS city, left(trim(state, ' '), 100) AS state,
             left(trim(postal_code, ' '), 20) AS postal_code, left(trim(region, ' '), 50) AS region
      FROM raw_geography)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY upper(city), upper(state), upper(postal_code), upper(region)
    ORDER BY city, state, postal_code, region)
