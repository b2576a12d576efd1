-- Customers and fact rows at the unknown place, by cause.
SELECT cause, count(DISTINCT billed_customer_id) AS customers, count(has_place) AS row_count,
       100 * count(has_place) / nullif((SELECT count(*) FROM sales_star), 0) AS row_percent
FROM unnest(['unmatched_address', 'unknown_customer', 'all']) causes(cause)
LEFT JOIN (SELECT * FROM sales_star WHERE NOT has_place)
    ON cause = 'all' OR (cause = 'unknown_customer') = (customer_id = 'Unknown')
GROUP BY cause
