-- Units in the four weeks on either side of each price change.
SELECT new.product_id, new.valid_from AS change_date, old.max_price AS old_price,
       new.max_price AS new_price,
       coalesce(sum(units) FILTER (sale_date < new.valid_from), 0)::BIGINT AS units_before,
       coalesce(sum(units) FILTER (sale_date >= new.valid_from), 0)::BIGINT AS units_after
FROM price_validity_intervals AS new
JOIN price_validity_intervals AS old ON old.product_id = new.product_id
    AND old.valid_until = new.valid_from
LEFT JOIN typed_sales s ON s.product = new.product_id
    AND sale_date BETWEEN new.valid_from - 28 AND new.valid_from + 27
WHERE old.max_price <> new.max_price
GROUP BY 1, 2, 3, 4
