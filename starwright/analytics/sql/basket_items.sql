-- The products in each invoice's basket, with the number of baskets that hold each.
SELECT *, count(*) OVER (PARTITION BY product) AS support
FROM (SELECT DISTINCT invoice, product FROM typed_sales
      WHERE invoice <> '' AND product <> '' AND units > 0)
