-- Lines of listed products with their volume.
SELECT invoice AS invoice_id, product AS product_id, units, capacity_litres,
       TRY_CAST(units::DECIMAL(19, 0) * capacity_litres AS DECIMAL(12, 3)) AS litres
FROM typed_sales JOIN listed_products USING (product)
