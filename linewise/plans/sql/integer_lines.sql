-- Each integer in decimal, null for null.
SELECT value_id, CAST(value AS VARCHAR) AS line FROM int_values
