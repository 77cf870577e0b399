-- Runs of consecutive attendance days per employee, with the days absent before each.
WITH fields AS (
    SELECT string_split(value, ',') AS f FROM dept_lines
), days AS (
    SELECT DISTINCT f[1] AS employee, regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS day FROM fields
), dated AS (
    SELECT DISTINCT employee, CAST(try_strptime(day, '%d-%m-%Y') AS DATE) AS day
    FROM days WHERE regexp_full_match(day, '[0-9]{1,2}-[0-9]{2}-[0-9]{4}')
), numbered AS (
    SELECT employee, day, day - CAST(row_number() OVER (PARTITION BY employee ORDER BY day) AS INTEGER) AS run
    FROM dated WHERE day IS NOT NULL
), runs AS (
    SELECT employee, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
    FROM numbered GROUP BY employee, run
)
SELECT employee, first_day, last_day, n_days,
       date_diff('day', lag(last_day) OVER (PARTITION BY employee ORDER BY first_day), first_day) - 1 AS days_absent
FROM runs
