-- Active customers per first buying month and months since.
WITH purchases AS (
    SELECT buyer, sale_date,
           date_trunc('month', min(sale_date) OVER (PARTITION BY buyer))::DATE AS cohort_month
    FROM typed_sales
    WHERE buyer <> '' AND units > 0 AND year(sale_date) BETWEEN 2002 AND 2009
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_since,
       count(DISTINCT buyer) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM purchases
      GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
