-- The slope of log units on log price, both measured from their product's mean.
SELECT category, count(*) AS observations, count(DISTINCT product) AS products,
       CASE WHEN bool_or(was_repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT product, ln(unit_price) - avg(ln(unit_price)) OVER same AS x,
           ln(units) - avg(ln(units)) OVER same AS y,
           unit_price > min(unit_price) OVER same AS was_repriced
    FROM priced_sales
    WHERE units > 0 AND unit_price > 0
    WINDOW same AS (PARTITION BY product)
)
JOIN (SELECT DISTINCT product, category FROM listed_products) USING (product)
GROUP BY category
