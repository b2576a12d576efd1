-- The calendar key of each sale day.
SELECT sale_date, count(*) AS row_count, strftime(sale_date, '%Y%m%d')::INTEGER AS date_key
FROM typed_sales
GROUP BY sale_date
