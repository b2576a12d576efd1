-- Booked against stated litres for each package text.
SELECT package, count(*) AS products, capacity_litres, container,
       TRY_CAST(volume.number AS DOUBLE) / CASE volume.unit WHEN 'l' THEN 1
           ELSE 1000 END AS stated_litres,
       coalesce(sum(sold), 0)::BIGINT AS units,
       (units::DECIMAL(20, 0) * capacity_litres)::DECIMAL(31, 3) AS booked_litres,
       units * stated_litres AS true_litres
FROM (
    SELECT lower(trim(package, ' ')) AS package, capacity_litres, container,
           regexp_extract(lower(package), '(\d+(?:\.\d+)?) *(ml|cc|cm3|l)', ['number', 'unit'])
               AS volume,
           (SELECT sum(units) FROM typed_sales s WHERE s.product = p.product) AS sold
    FROM listed_products p
)
GROUP BY package, capacity_litres, container, volume
