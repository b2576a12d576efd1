-- The month and weekday names of each sale day.
SELECT sale_date, count(*) AS row_count, monthname(sale_date) AS month_name,
       dayname(sale_date) AS weekday_name
FROM typed_sales
GROUP BY sale_date
