-- Missing, readable and malformed values of every staged day and number.
WITH cells(table_name, column_name, text, is_read) AS (
    SELECT 'raw_sales', 'sale_time', sale_time, sale_date IS NOT NULL FROM typed_sales
    UNION ALL SELECT 'raw_sales', 'quantity', quantity, units IS NOT NULL FROM typed_sales
    UNION ALL SELECT 'raw_prices', 'effective_time', effective_time, price_date IS NOT NULL
              FROM typed_prices
    UNION ALL SELECT 'raw_prices', 'price', price, unit_price IS NOT NULL FROM typed_prices
    UNION ALL SELECT 'raw_discounts', 'valid_from', written.valid_from, valid_from IS NOT NULL
              FROM typed_rules
    UNION ALL SELECT 'raw_discounts', 'valid_to', written.valid_to, valid_to IS NOT NULL
              FROM typed_rules
    UNION ALL SELECT 'raw_discounts', 'min_gross', written.min_gross, min_gross IS NOT NULL
              FROM typed_rules
    UNION ALL SELECT 'raw_discounts', 'percent', written.percent, rule_percent IS NOT NULL
              FROM typed_rules
    UNION ALL SELECT 'raw_stock', 'stock_time', stock_time, stock_date IS NOT NULL FROM typed_stock
    UNION ALL SELECT 'raw_stock', 'variation', variation, stock_quantity IS NOT NULL
              FROM typed_stock
    UNION ALL SELECT 'raw_employees', name, text,
                     try_strptime(regexp_extract(text, '^ *(\d\d?/\d\d?/\d{4})( |$)', 1),
                         '%m/%d/%Y') IS NOT NULL
              FROM raw_employees UNPIVOT INCLUDE NULLS (text FOR name IN (hire_date, birth_date))
), checked(table_name, column_name) AS (
    SELECT 'raw_sales', unnest(['sale_time', 'quantity'])
    UNION ALL SELECT 'raw_prices', unnest(['effective_time', 'price'])
    UNION ALL SELECT 'raw_discounts', unnest(['valid_from', 'valid_to', 'min_gross', 'percent'])
    UNION ALL SELECT 'raw_stock', unnest(['stock_time', 'variation'])
    UNION ALL SELECT 'raw_employees', unnest(['hire_date', 'birth_date'])
)
SELECT table_name, column_name,
       count(is_read) FILTER (coalesce(trim(text, ' '), '') = '') AS missing_rows,
       count(*) FILTER (is_read) AS readable_rows,
       count(*) FILTER (trim(text, ' ') <> '' AND NOT is_read) AS malformed_rows,
       min(text) FILTER (trim(text, ' ') <> '' AND NOT is_read) AS first_malformed
FROM checked LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
