-- The sales fact with business ids, without its running key, whose order is open.
SELECT strftime(sale_date, '%Y%m%d')::INTEGER AS date_key, invoice_id, product_id, customer_id,
       employee_id, postal_code, region, units, litres, unit_price,
       invoice_gross, invoice_discount, invoice_net
FROM sales_star
