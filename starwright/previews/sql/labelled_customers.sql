-- Both customer lists, tagged with their type.
SELECT 'Minorista' AS customer_type, * FROM raw_retail
UNION ALL BY NAME
SELECT 'Mayorista' AS customer_type, * RENAME (company_name AS full_name) FROM raw_wholesale
