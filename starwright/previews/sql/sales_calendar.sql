-- Every day of the standard calendar, with its lines.
SELECT sale_date, count(sale_time) AS line_count
FROM (SELECT calendar_date AS sale_date FROM dim_date)
LEFT JOIN typed_sales USING (sale_date)
GROUP BY sale_date
