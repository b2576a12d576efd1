-- Stock counts with a normal product id and their day and level read.
SELECT *,
       upper(rtrim(product_id, ' ')) AS product,
       try_strptime(regexp_extract(stock_time, '^ *(\d\d?/\d\d?/\d{4})( |$)', 1), '%m/%d/%Y')::DATE
           AS stock_date,
       TRY_CAST(regexp_extract(variation, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS stock_quantity
FROM raw_stock
