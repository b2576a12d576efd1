-- Business keys held by several rows.
SELECT key_name, key_value, count(*) AS row_count
FROM (
    SELECT 'product', product FROM listed_products
    UNION ALL SELECT 'employee', seller FROM listed_employees
    UNION ALL SELECT 'customer', upper(rtrim(customer_id, ' ')) FROM customer_homes
    UNION ALL SELECT 'place', upper(rtrim(city, ' ') || '|' || rtrim(state, ' '))
              FROM distinct_places
    UNION ALL SELECT 'price', product || '|' || price_date FROM typed_prices
) held(key_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING count(*) > 1
