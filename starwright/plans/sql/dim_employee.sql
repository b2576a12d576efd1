-- The staff, numbered in the order of their columns, and the unknown member.
SELECT row_number() OVER (ORDER BY employee_id, full_name, gender NULLS FIRST, category NULLS FIRST,
                                   hire_date NULLS FIRST, birth_date NULLS FIRST,
                                   education_level NULLS FIRST) AS employee_key,
       * EXCLUDE (seller)
FROM listed_employees
UNION ALL
SELECT -1, 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL
