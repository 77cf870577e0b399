-- Lines per trimmed department label and field 4 as stored (null when absent).
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
)
SELECT regexp_replace(string_split(body, ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label,
       CASE WHEN n_fields >= 5 THEN string_split(body, ',')[5] END AS day,
       count(*) AS n
FROM parsed
WHERE n_fields >= 4
GROUP BY 1, 2
