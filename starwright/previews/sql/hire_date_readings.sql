-- Each hire date as a day.
SELECT hire_date, count(*) AS row_count,
       try_strptime(regexp_extract(hire_date, '^ *(\d\d?/\d\d?/\d{4})( |$)', 1), '%m/%d/%Y')::DATE
           AS read_as
FROM raw_employees
GROUP BY hire_date
