-- The day, within the years 1 to 9999, that each date cell stands for as a serial number.
SELECT cell, row_count,
       CASE WHEN is_numeric AND days BETWEEN -693593 AND 2958465
            THEN DATE '1899-12-30' + days END AS read_as
FROM (SELECT *, TRY_CAST(trunc(TRY_CAST(cell AS DOUBLE)) AS INTEGER) AS days
      FROM numeric_date_cells)
