-- The catalogue, numbered in the order of its columns.
SELECT row_number() OVER (ORDER BY product_id, detail, category, presentation, container, is_diet,
                                   capacity_litres) AS product_key,
       product_id, detail, category, presentation, container, is_diet, capacity_litres
FROM listed_products
