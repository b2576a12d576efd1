-- Customer records with the places in their town.
SELECT * EXCLUDE (town_city, town_state)
FROM customer_records LEFT JOIN distinct_places ON town_city = upper(city)
    AND town_state = upper(state)
