-- Exact 64-bit total of all non-null integers, 0 when there are none.
SELECT CAST(coalesce(sum(CAST(value AS BIGINT)), 0) AS BIGINT) AS total,
       CAST(CAST(coalesce(sum(CAST(value AS BIGINT)), 0) AS BIGINT) AS VARCHAR) AS line
FROM int_values
