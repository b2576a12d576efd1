-- The calendar numbers of each sale day.
SELECT sale_date, count(*) AS row_count, year(sale_date)::INTEGER AS year,
       quarter(sale_date)::INTEGER AS quarter,
       month(sale_date)::INTEGER AS month, day(sale_date)::INTEGER AS day,
       (dayofweek(sale_date) + 1)::INTEGER AS weekday
FROM typed_sales
GROUP BY sale_date
