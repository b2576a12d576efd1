-- Whether each sale day is a holiday.
SELECT sale_date, count(*) AS row_count, count(holiday) > 0 AS is_holiday
FROM typed_sales LEFT JOIN holiday_days ON holiday = sale_date
GROUP BY sale_date
