-- Litres per day for each category and type of day.
WITH days AS (
    SELECT calendar_date AS sale_date,
           CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend'
               ELSE 'workday' END AS day_type,
           unnest((SELECT list(DISTINCT category) FROM sales_star)) AS category
    FROM dim_date
    WHERE calendar_date BETWEEN (SELECT min(sale_date) FROM sales_star)
        AND (SELECT max(sale_date) FROM sales_star)
)
SELECT *, litres_per_day / nullif(max(litres_per_day) FILTER (day_type = 'workday')
                                  OVER (PARTITION BY category), 0) AS workday_ratio
FROM (
    SELECT category, day_type, count(DISTINCT sale_date) AS day_count,
           coalesce(sum(s.litres), 0)::DECIMAL(22, 3) AS litres,
           coalesce(sum(s.litres), 0)::DOUBLE / day_count AS litres_per_day
    FROM days LEFT JOIN sales_star s USING (category, sale_date)
    GROUP BY category, day_type
)
