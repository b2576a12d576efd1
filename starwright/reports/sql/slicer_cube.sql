-- Every subtotal over the five small slicers.
SELECT grouping(category, region, customer_type, container, year)::INTEGER AS rolled_up,
       category, region, customer_type, container, year, count(*) AS row_count,
       sum(units)::BIGINT AS units, sum(litres)::DECIMAL(22, 3) AS litres,
       count(DISTINCT invoice_id) AS invoices
FROM sales_star
GROUP BY CUBE (category, region, customer_type, container, year)
HAVING count(*) > 0
