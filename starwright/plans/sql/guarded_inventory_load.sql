-- The verdict on each stock file.
SELECT file_name, CASE WHEN bad_lines > 0 THEN 'refused' ELSE 'loaded' END AS status,
       line_count, unlisted_lines, bad_lines,
       (CASE WHEN bad_lines > 0 THEN 0 ELSE fact_rows END)::BIGINT AS loaded_rows
FROM (
    SELECT file_name, count(is_whole) AS line_count,
           count(*) FILTER (is_whole AND catalogue_rows = 0) AS unlisted_lines,
           count(*) FILTER (NOT is_whole OR (catalogue_rows > 0 AND NOT is_sound)) AS bad_lines,
           coalesce(sum(catalogue_rows), 0) AS fact_rows
    FROM inbound_files LEFT JOIN delivered_stock USING (file_name)
    WHERE feed = 'stock'
    GROUP BY file_name
)
