-- The cleaned staff rows.
SELECT * EXCLUDE (seller) FROM listed_employees
