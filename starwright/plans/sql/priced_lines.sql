-- The priced lines with their ids as billed.
SELECT invoice_id, sale_date, customer_id, employee_id, product_id, units, region, unit_price,
       line_amount
FROM priced_sales
