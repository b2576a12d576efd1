-- Sales lines with their day and quantity read, and normal ids beside the raw ones.
SELECT *,
       upper(rtrim(invoice_id, ' ')) AS invoice,
       upper(rtrim(customer_id, ' ')) AS buyer,
       upper(rtrim(employee_id, ' ')) AS seller,
       upper(rtrim(product_id, ' ')) AS product,
       CASE WHEN NOT starts_with(trim(sale_time, ' '), '0000')
            THEN TRY_CAST(regexp_extract(sale_time, '^ *(\d{4}-\d\d?-\d\d?)( |$)', 1) AS DATE)
       END AS sale_date,
       TRY_CAST(regexp_extract(quantity, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS units
FROM raw_sales
