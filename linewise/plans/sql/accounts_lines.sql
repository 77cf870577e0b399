-- Lines with at least four fields whose field 3 is exactly Accounts, unchanged.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
)
SELECT line_id, value
FROM parsed
WHERE n_fields >= 4 AND string_split(body, ',')[4] = 'Accounts'
