-- Lines with fewer than four fields, with their field count.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
)
SELECT line_id, source_file, line_no, value, CAST(n_fields AS INTEGER) AS n_fields
FROM parsed
WHERE n_fields < 4
