-- The catalogue rows that are loaded, cleaned, with a normal id.
SELECT * REPLACE (left(trim(product_id, ' '), 50) AS product_id,
           left(trim(detail, ' '), 150) AS detail),
       upper(rtrim(left(trim(product_id, ' '), 50), ' ')) AS product
FROM classified_products
WHERE trim(product_id, ' ') <> '' AND detail IS NOT NULL AND package IS NOT NULL
