-- The employee dimension that a load would store.
SELECT * FROM dim_employee
