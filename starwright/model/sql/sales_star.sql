-- The sales fact with the attributes of the dimension rows that each row was paired with.
SELECT * FROM (
    SELECT l.invoice AS invoice_id, l.sale_date,
           year(l.sale_date)::INTEGER AS year, month(l.sale_date)::INTEGER AS month,
           l.product AS product_id, p.detail, p.category, p.container, p.is_diet,
           coalesce(c.customer_id, 'Unknown') AS customer_id,
           coalesce(c.customer_type, 'Unknown') AS customer_type, c.birth_date,
           coalesce(e.seller, 'Unknown') AS employee_id,
           coalesce(c.city, 'Unknown') AS city, coalesce(c.state, 'Unknown') AS state,
           coalesce(c.postal_code, 'Unknown') AS postal_code,
           coalesce(c.region, 'Unknown') AS region,
           c.region IS NOT NULL AS has_place, l.region AS billed_region,
           l.buyer AS billed_customer_id,
           l.units, TRY_CAST(l.units::DECIMAL(19, 0) * p.capacity_litres AS DECIMAL(12, 3))
               AS litres,
           round(l.unit_price, 2)::DECIMAL(12, 2) AS unit_price,
           i.invoice_gross, i.invoice_discount, i.invoice_net
    FROM priced_sales l
    JOIN settled_invoices i ON i.invoice_id = l.invoice
    JOIN listed_products p ON p.product = l.product
    LEFT JOIN customer_sale_places c ON c.customer_id = l.buyer
    LEFT JOIN listed_employees e ON e.seller = l.seller
)
WHERE year BETWEEN 2002 AND 2009
  AND litres + unit_price + invoice_gross + invoice_discount + invoice_net IS NOT NULL
