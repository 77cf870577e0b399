-- The first five fields of every line by name, null where the line is shorter.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
)
SELECT line_id,
       CASE WHEN n_fields > 0 THEN string_split(body, ',')[1] END AS field_0,
       CASE WHEN n_fields > 1 THEN string_split(body, ',')[2] END AS name,
       CASE WHEN n_fields > 2 THEN string_split(body, ',')[3] END AS field_2,
       CASE WHEN n_fields > 3 THEN string_split(body, ',')[4] END AS department,
       CASE WHEN n_fields > 4 THEN string_split(body, ',')[5] END AS field_4,
       CAST(n_fields AS INTEGER) AS n_fields
FROM parsed
