-- Cleaned customer records with the town that they are looked up by.
SELECT customer_type, left(trim(customer_id, ' '), 50) AS customer_id,
       left(trim(full_name, ' '), 150) AS full_name,
       try_strptime(regexp_extract(birth_date,
           '^ *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{8})( |$)', 1),
                    ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d'])::DATE AS birth_date,
       upper(trim(city, ' ')) AS town_city, upper(trim(state, ' ')) AS town_state,
       upper(trim(postal_code, ' ')) AS own_postal_code
FROM labelled_customers
WHERE customer_id IS NOT NULL AND full_name IS NOT NULL
