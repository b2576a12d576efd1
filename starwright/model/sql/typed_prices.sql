-- Price rows with a normal product id and their day and price read.
SELECT *,
       upper(rtrim(product_id, ' ')) AS product,
       TRY_CAST(regexp_extract(effective_time, '^ *(\d{4}-\d\d?-\d\d?)( |$)', 1) AS DATE)
           AS price_date,
       TRY_CAST(regexp_extract(price, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(12, 4))
           AS unit_price
FROM raw_prices
