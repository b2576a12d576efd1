-- The attempt that finishes each step when a load breaks off after the priced lines.
SELECT table_name,
       CASE WHEN table_name LIKE 'dim%' OR table_name = 'priced_lines' THEN 1 ELSE 2 END AS attempt,
       row_count
FROM (SELECT table_name, row_count FROM warehouse_refresh
      UNION ALL
      SELECT table_name, row_count FROM sales_staging_refresh)
