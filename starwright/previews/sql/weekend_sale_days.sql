-- Whether each sale day falls on a weekend.
SELECT sale_date, count(*) AS row_count, isodow(sale_date) >= 6 AS is_weekend FROM typed_sales
GROUP BY sale_date
