-- One row per day of the standard calendar.
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS calendar_date,
       year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
       monthname(d) AS month_name, day(d)::INTEGER AS day, dayname(d) AS weekday_name,
       d::DATE IN (SELECT holiday FROM holiday_days) AS is_holiday, isodow(d) >= 6 AS is_weekend
FROM generate_series(DATE '2002-01-01', DATE '2009-12-31', INTERVAL 1 DAY) days(d)
