-- Whether each date cell of the holiday and staff sheets is a number.
SELECT cell, count(*) AS row_count,
       coalesce(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), false)
           AS is_numeric
FROM (SELECT serial AS cell FROM raw_holidays
      UNION ALL
      SELECT unnest([hire_date, birth_date]) FROM raw_employees)
GROUP BY cell
