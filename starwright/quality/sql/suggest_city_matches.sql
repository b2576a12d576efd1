-- The nearest known city in the same state, for each address that matches no place.
WITH known AS (
    SELECT DISTINCT lower(city) AS city, lower(state) AS state FROM distinct_places
), unmatched AS (
    SELECT city, state, count(*) AS customer_rows
    FROM (SELECT lower(trim(city, ' ')) AS city, lower(trim(state, ' ')) AS state
          FROM labelled_customers)
    ANTI JOIN known USING (city, state)
    WHERE city <> '' AND state <> ''
    GROUP BY city, state
), compared AS (
    -- DuckDB counts edits in bytes, so each pair is first respelled in one-byte characters.
    SELECT u.city, u.state, k.city AS suggested_city,
           list_sort(list_distinct(string_split(u.city || k.city, ''))) AS alphabet,
           levenshtein(array_to_string([chr(list_position(alphabet, c))
               FOR c IN string_split(u.city, '')], ''),
                       array_to_string([chr(list_position(alphabet, c))
                           FOR c IN string_split(k.city, '') IF c <> ''], '')
           )::INTEGER AS edit_count
    FROM unmatched u JOIN known k ON u.state = k.state AND abs(length(u.city) - length(k.city)) <= 2
)
SELECT city, state, customer_rows, suggested_city, edit_count
FROM unmatched LEFT JOIN (SELECT * FROM compared WHERE edit_count <= 2) USING (city, state)
QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY edit_count, suggested_city) = 1
