-- Each customer's units and the shares that their segment is learned from.
SELECT buyer AS customer_id, sum(s.units)::BIGINT AS units,
       sum(if(category = 'Cola', s.units, 0)) / sum(s.units) AS cola_share,
       sum(if(category = 'Beer', s.units, 0)) / sum(s.units) AS beer_share,
       sum(if(category = 'Soda', s.units, 0)) / sum(s.units) AS soda_share,
       sum(if(category = 'Juices', s.units, 0)) / sum(s.units) AS juices_share,
       sum(if(category = 'Energy Drinks', s.units, 0)) / sum(s.units) AS energy_share,
       sum(if(category = 'Otros', s.units, 0)) / sum(s.units) AS other_share
FROM typed_sales s JOIN listed_products USING (product)
WHERE buyer <> '' AND s.units > 0
GROUP BY buyer
