-- Each typed line with every price of its product's latest price day.
SELECT s.*, p.unit_price, (s.units::DECIMAL(19, 0) * p.unit_price)::DECIMAL(23, 4) AS line_amount
FROM (SELECT * FROM typed_sales WHERE sale_date IS NOT NULL) s
ASOF JOIN (SELECT DISTINCT product, price_date FROM typed_prices WHERE price_date IS NOT NULL) d
    ON s.product = d.product AND s.sale_date >= d.price_date
JOIN typed_prices p ON p.product = d.product AND p.price_date = d.price_date
