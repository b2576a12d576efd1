-- Products classed by their cumulative share of revenue.
SELECT *, row_number() OVER so_far AS revenue_rank,
       (sum(revenue) OVER so_far)::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share,
       CASE WHEN sum(revenue) OVER so_far - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN sum(revenue) OVER so_far - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product AS product_id, sum(line_amount) AS revenue FROM priced_sales GROUP BY product)
WHERE revenue > 0
WINDOW so_far AS (ORDER BY revenue DESC, product_id)
