-- Exact-Accounts counts per name with the latest arrival time of a counted line.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
)
SELECT string_split(body, ',')[2] AS name, count(*) AS n, max(loaded_at) AS last_loaded_at
FROM parsed
WHERE n_fields >= 4 AND string_split(body, ',')[4] = 'Accounts'
GROUP BY 1
