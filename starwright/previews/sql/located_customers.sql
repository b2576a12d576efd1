-- Customer records with the key of each place in their town, or -1.
SELECT customer_id, full_name, birth_date, customer_type, coalesce(place, -1) AS customer_geo_key
FROM customer_records
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY city, state, postal_code, region) AS place
           FROM distinct_places)
    ON town_city = upper(city) AND town_state = upper(state)
