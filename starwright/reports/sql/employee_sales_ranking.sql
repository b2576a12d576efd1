-- Sellers ranked by yearly revenue within their job title.
SELECT year(sale_date)::INTEGER AS year, seller AS employee_id, job_title,
       sum(line_amount) AS revenue,
       count(DISTINCT invoice) AS invoices, count(DISTINCT buyer) AS customers,
       (rank() OVER (PARTITION BY year(sale_date),
           job_title ORDER BY sum(line_amount) DESC))::INTEGER AS revenue_rank
FROM priced_sales
JOIN (SELECT seller, coalesce(min(upper(category)), '') AS job_title FROM listed_employees
      GROUP BY seller)
    USING (seller)
WHERE line_amount IS NOT NULL
GROUP BY year(sale_date), seller, job_title
