-- Sales lines by the number of matches in each lookup.
SELECT *, count(*) AS source_lines,
       count(*) * price_matches * product_matches * customer_matches * employee_matches
           AS expanded_rows
FROM (
    SELECT v.price_rows AS price_matches,
           (SELECT count(*) FROM listed_products p WHERE p.product = s.product) AS product_matches,
           (SELECT greatest(count(*), 1) FROM customer_sale_places c WHERE c.customer_id = s.buyer)
                       AS customer_matches,
           (SELECT greatest(count(*), 1) FROM listed_employees e WHERE e.seller = s.seller)
                       AS employee_matches
    FROM typed_sales s
    JOIN price_validity_intervals v
        ON v.product_id = s.product AND sale_date >= valid_from
            AND (sale_date < valid_until OR valid_until IS NULL)
    WHERE invoice IS NOT NULL
)
WHERE product_matches > 0
GROUP BY price_matches, product_matches, customer_matches, employee_matches
