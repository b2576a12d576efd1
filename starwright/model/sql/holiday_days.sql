-- The days on which a named holiday falls.
SELECT DISTINCT read_as AS holiday
FROM raw_holidays JOIN serial_day_readings ON cell = serial
WHERE name IS NOT NULL AND read_as IS NOT NULL
