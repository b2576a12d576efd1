-- Lines with their seller's key, or -1.
SELECT invoice AS invoice_id, product AS product_id, seller AS employee_id,
       coalesce(employee_key, -1) AS employee_key
FROM typed_sales LEFT JOIN dim_employee e ON upper(rtrim(e.employee_id, ' ')) = seller
    AND employee_key > 0
