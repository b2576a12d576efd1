-- The staff rows that are loaded, cleaned, with a normal id.
SELECT left(trim(employee_id, ' '), 50) AS employee_id,
       left(trim(full_name, ' '), 150) AS full_name,
       upper(left(trim(gender, ' '), 1)) AS gender,
       left(trim(category, ' '), 50) AS category,
       try_strptime(regexp_extract(hire_date, '^ *(\d\d?/\d\d?/\d{4})( |$)', 1), '%m/%d/%Y')::DATE
           AS hire_date,
       try_strptime(regexp_extract(birth_date, '^ *(\d\d?/\d\d?/\d{4})( |$)', 1), '%m/%d/%Y')::DATE
           AS birth_date,
       left(trim(education_level, ' '), 50) AS education_level,
       upper(rtrim(left(trim(employee_id, ' '), 50), ' ')) AS seller
FROM identified_employees
WHERE full_name IS NOT NULL
