-- Each stock time as a day.
SELECT stock_time, count(*) AS row_count, stock_date AS read_as FROM typed_stock GROUP BY ALL
