-- Each spelling of a city without case and padding.
SELECT city, count(*) AS row_count, lower(trim(city, ' ')) AS read_as FROM raw_retail GROUP BY city
