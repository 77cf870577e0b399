-- Distinct attendances with their earliest delivery; quoted fields may hold commas.
WITH readable AS (
    SELECT loaded_at,
           list_transform(
               regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: regexp_replace(
                   CASE WHEN x LIKE '"%' THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END,
                   '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           ) AS f
    FROM dept_lines
    WHERE regexp_full_match(',' || value, '(?s)(,("([^"]|"")*"|[^",][^,]*|))*')
), dated AS (
    SELECT f, loaded_at, CAST(try_strptime(f[5], '%d-%m-%Y') AS DATE) AS day
    FROM readable WHERE regexp_full_match(f[5], '[0-9]{1,2}-[0-9]{2}-[0-9]{4}')
)
SELECT f[1] AS employee, f[2] AS name, f[3] AS dept_id, f[4] AS department, day, min(loaded_at) AS first_loaded_at
FROM dated WHERE day IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
