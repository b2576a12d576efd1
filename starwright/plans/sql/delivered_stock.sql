-- Each line of each stock file, read, with the number of catalogue rows that its product has.
SELECT *, is_whole AND coalesce(year(stock_date) BETWEEN 2002 AND 2009, false)
              AND stock_quantity IS NOT NULL AS is_sound,
       (SELECT count(*) FROM listed_products p WHERE p.product = l.product_id) AS catalogue_rows
FROM (
    SELECT file_name, digest, len(fields) = 3 AS is_whole,
           upper(rtrim(fields[2], ' ')) AS product_id,
           try_strptime(regexp_extract(fields[1], '^ *(\d\d?/\d\d?/\d{4})( |$)', 1),
               '%m/%d/%Y')::DATE AS stock_date,
           TRY_CAST(regexp_extract(fields[3], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS stock_quantity
    FROM delivered_lines
    WHERE feed = 'stock'
) l
