-- The exact-Accounts counts keyed by department and name (all lines long enough).
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
)
SELECT string_split(body, ',')[4] AS department,
       string_split(body, ',')[2] AS name,
       count(*) AS n,
       string_split(body, ',')[4] || ',' || string_split(body, ',')[2] || ': ' || count(*) AS line
FROM parsed
WHERE n_fields >= 4 AND string_split(body, ',')[4] = 'Accounts'
GROUP BY 1, 2
