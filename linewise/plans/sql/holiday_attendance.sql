-- Who attended on New Year, Good Friday, Easter Monday or Christmas.
-- Easter Sundays of the recorded years are listed as dates.
WITH fields AS (
    SELECT string_split(value, ',') AS f FROM dept_lines
), days AS (
    SELECT DISTINCT f[1] AS employee, regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS day FROM fields
), dated AS (
    SELECT employee, CAST(try_strptime(day, '%d-%m-%Y') AS DATE) AS day
    FROM days WHERE regexp_full_match(day, '[0-9]{1,2}-[0-9]{2}-[0-9]{4}')
), easter(sunday) AS (
    VALUES (DATE '2023-04-09'), (DATE '2024-03-31'), (DATE '2025-04-20'), (DATE '2026-04-05')
), named AS (
    SELECT employee, day,
           CASE WHEN strftime(day, '%m-%d') = '01-01' THEN 'New Year'
                WHEN strftime(day, '%m-%d') = '12-25' THEN 'Christmas'
                WHEN day + 2 IN (SELECT sunday FROM easter) THEN 'Good Friday'
                WHEN day - 1 IN (SELECT sunday FROM easter) THEN 'Easter Monday' END AS holiday
    FROM dated WHERE day IS NOT NULL
)
SELECT DISTINCT employee, day, holiday FROM named WHERE holiday IS NOT NULL
