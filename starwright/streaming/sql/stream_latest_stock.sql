-- Each product's lowest level at its latest counted moment.
SELECT product AS product_id, strftime(max(moment), '%Y-%m-%d %H:%M:%S') AS counted_at,
       first(stock_quantity ORDER BY moment DESC, stock_quantity) AS stock_quantity,
       count(*) AS readings
FROM (
    SELECT *, stock_date + coalesce(try_strptime(
        replace(regexp_extract(upper(stock_time), '^ *[^ ]+ (\d\d:\d\d:\d\d [AP]\.M\.) *$', 1), '.',
            ''),
        '%I:%M:%S %p')::TIME, TIME '00:00:00') AS moment
    FROM typed_stock
)
WHERE trim(product, ' ') <> '' AND stock_date IS NOT NULL AND stock_quantity IS NOT NULL
GROUP BY product
