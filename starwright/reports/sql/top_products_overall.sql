-- The ten products with the most litres.
SELECT *, (row_number() OVER (ORDER BY litres DESC, product_id))::INTEGER AS litres_rank
FROM (SELECT product_id, min(detail) AS detail, sum(litres)::DECIMAL(22, 3) AS litres
      FROM sales_star GROUP BY product_id)
QUALIFY litres_rank <= 10
