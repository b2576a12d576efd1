-- Each price time as a day.
SELECT effective_time, count(*) AS row_count, price_date AS read_as FROM typed_prices GROUP BY ALL
