-- Ascending line ids per trimmed label, name and id range of 65536 ids.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
)
SELECT regexp_replace(string_split(body, ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label,
       string_split(body, ',')[2] AS name,
       line_id >> 16 AS chunk,
       list(line_id ORDER BY line_id) AS line_ids,
       count(*) AS n
FROM parsed
WHERE n_fields >= 4
GROUP BY 1, 2, 3
