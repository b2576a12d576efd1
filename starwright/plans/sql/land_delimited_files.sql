-- The delivered lines that have their feed's number of fields.
SELECT file_name, feed, fields[1] AS city, fields[2] AS state, fields[3] AS postal_code,
       fields[4] AS region
FROM delivered_lines WHERE feed = 'regions' AND len(fields) = 4
UNION ALL BY NAME
SELECT file_name, feed, fields[1] AS product_id, fields[2] AS detail, fields[3] AS package
FROM delivered_lines WHERE feed = 'products' AND len(fields) = 3
UNION ALL BY NAME
SELECT file_name, feed, fields[1] AS stock_time, fields[2] AS product_id, fields[3] AS variation
FROM delivered_lines WHERE feed = 'stock' AND len(fields) = 3
