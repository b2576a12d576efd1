-- The staged sales numbered in the order of their raw text.
SELECT row_number() OVER (ORDER BY invoice_id NULLS FIRST, product_id NULLS FIRST,
           sale_time NULLS FIRST,
                                   customer_id NULLS FIRST, employee_id NULLS FIRST,
                                   quantity NULLS FIRST,
                                   region NULLS FIRST) AS line_key, *
FROM raw_sales
