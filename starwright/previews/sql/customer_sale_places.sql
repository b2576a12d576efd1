-- Customer rows with the places that share their city, state and postal code.
SELECT upper(rtrim(customer_id, ' ')) AS customer_id, customer_type, birth_date, p.*
FROM customer_homes h
LEFT JOIN distinct_places p ON upper(rtrim(p.city, ' ')) = upper(rtrim(h.city, ' '))
                           AND upper(rtrim(p.state, ' ')) = upper(rtrim(h.state, ' '))
                           AND upper(rtrim(p.postal_code, ' ')) = upper(rtrim(h.postal_code, ' '))
