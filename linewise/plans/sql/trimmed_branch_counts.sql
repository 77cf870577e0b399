-- Lines per trimmed department (Accounts or HR) and untrimmed name, short lines skipped.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
), labelled AS (
    SELECT regexp_replace(string_split(body, ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label, string_split(body, ',')[2] AS name
    FROM parsed WHERE n_fields >= 4
)
SELECT label, name, count(*) AS n, label || ', ' || name || ': ' || count(*) AS line
FROM labelled
WHERE label IN ('Accounts', 'HR')
GROUP BY 1, 2
