-- Staff rows with an id.
SELECT * FROM raw_employees WHERE trim(employee_id, ' ') <> ''
