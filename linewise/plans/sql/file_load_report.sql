-- Per file: arrival time, lines, empty lines, short lines and exact-Accounts lines.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
)
SELECT source_file,
       max(loaded_at) AS loaded_at,
       count(*) AS n_lines,
       count(*) FILTER (WHERE value = '') AS n_empty,
       count(*) FILTER (WHERE n_fields < 4) AS n_short,
       count(*) FILTER (WHERE n_fields >= 4 AND string_split(body, ',')[4] = 'Accounts') AS n_accounts
FROM parsed
GROUP BY 1
