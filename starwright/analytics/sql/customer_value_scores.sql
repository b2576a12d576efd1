-- Recency, frequency and revenue, each scored by fifths.
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM (
    SELECT buyer AS customer_id, max(sale_date) AS last_date, count(DISTINCT invoice) AS invoices,
           sum(line_amount) AS revenue
    FROM priced_sales
    WHERE year(sale_date) BETWEEN 2002 AND 2009 AND invoice IS NOT NULL AND line_amount IS NOT NULL
        AND buyer <> ''
    GROUP BY buyer
)
