-- Each invoice's discount, spread over its products by cumulative rounding in order of id.
SELECT invoice_id, product_id, product_amount, best_percent,
       round(sum(exact) OVER (PARTITION BY invoice_id), 2)::DECIMAL(22, 2) AS invoice_discount,
       (round(sum(exact) OVER so_far, 2) - round(sum(exact) OVER so_far - exact, 2))::DECIMAL(22, 2)
           AS discount_share
FROM (
    SELECT d.invoice_id, product AS product_id, best_percent, sum(line_amount) AS product_amount,
           product_amount * best_percent * 0.01 AS exact
    FROM priced_sales JOIN best_discounts d ON d.invoice_id = invoice
    WHERE line_amount IS NOT NULL AND best_percent IS NOT NULL
    GROUP BY d.invoice_id, product, best_percent
)
WINDOW so_far AS (PARTITION BY invoice_id ORDER BY product_id)
