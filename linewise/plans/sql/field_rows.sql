-- One row per field of every line, with its 0-based position.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
), listed AS (
    SELECT line_id,
           CASE WHEN n_fields = 0 THEN []::VARCHAR[] ELSE string_split(body, ',') END AS fields
    FROM parsed
), positions AS (
    SELECT line_id, fields, unnest(generate_series(1, len(fields))) AS pos FROM listed
)
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, fields[pos] AS field
FROM positions
