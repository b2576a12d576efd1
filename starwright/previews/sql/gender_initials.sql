-- The initial of each gender text.
SELECT gender, count(*) AS row_count, upper(trim(gender, ' ')[1]) AS read_as FROM raw_employees
GROUP BY gender
