-- Streamed lines end up priced exactly as a batch load prices them.
SELECT * FROM priced_lines
