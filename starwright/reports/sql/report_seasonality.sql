-- Each calendar month's mean litres, and that over the mean of all months.
SELECT *, avg_litres / nullif(avg(avg_litres) OVER (), 0) AS seasonal_index
FROM (SELECT month, count(*) AS year_count, sum(litres)::DOUBLE / count(*) AS avg_litres
      FROM report_monthly_trend GROUP BY month)
