-- The priced lines with normal ids.
SELECT invoice AS invoice_id, sale_date, buyer AS customer_id, seller AS employee_id,
       product AS product_id,
       units, region, unit_price, line_amount
FROM priced_sales
