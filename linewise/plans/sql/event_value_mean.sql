-- Mean of the non-null event values; no row when there are none.
SELECT sum(value) / count(value) AS mean, 'Average: ' || CAST(sum(value) / count(value) AS VARCHAR) AS line
FROM events HAVING count(value) > 0
