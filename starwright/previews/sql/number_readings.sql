-- Each quantity, price and percent as an integer and as decimals of four and two places.
SELECT cell, count(*) AS row_count,
       TRY_CAST(regexp_extract(cell, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS as_quantity,
       TRY_CAST(digits AS DECIMAL(12, 4)) AS as_price,
       TRY_CAST(digits AS DECIMAL(5, 2)) AS as_percent
FROM (SELECT cell, regexp_extract(cell, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS digits
      FROM (SELECT quantity AS cell FROM raw_sales
            UNION ALL SELECT price FROM raw_prices
            UNION ALL SELECT "percent" FROM raw_discounts))
GROUP BY ALL
