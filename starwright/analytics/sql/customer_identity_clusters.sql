-- Ids joined by chains of equal name and postal code.
WITH RECURSIVE records AS (
    SELECT DISTINCT upper(trim(customer_id, ' ')) AS id,
           nullif(upper(trim(full_name, ' ')), '') AS name,
           nullif(upper(trim(postal_code, ' ')), '') AS code
    FROM labelled_customers
    WHERE trim(customer_id, ' ') <> ''
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM records a JOIN records b USING (name, code)
), reach(id, other) AS (
    SELECT id, id FROM records
    UNION
    SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other
)
SELECT id AS customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
