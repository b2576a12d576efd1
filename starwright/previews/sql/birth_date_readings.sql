-- Each customer birth date as a day.
SELECT birth_date, count(*) AS row_count,
       try_strptime(regexp_extract(birth_date,
           '^ *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{8})( |$)', 1),
                    ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d'])::DATE AS read_as
FROM raw_retail
GROUP BY birth_date
