-- The cleaned addresses in their smallest spelling.
SELECT *
FROM (SELECT left(trim(city, ' '), 100) AS city, left(trim(state, ' '), 100) AS state,
             left(trim(postal_code, ' '), 20) AS postal_code
      FROM coded_addresses)
QUALIFY 1 = row_number() OVER (PARTITION BY upper(city), upper(state), upper(postal_code)
                               ORDER BY city, state, postal_code)
