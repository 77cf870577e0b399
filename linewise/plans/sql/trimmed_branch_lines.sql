-- Lines whose trimmed department is Accounts or HR, with that label.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
), labelled AS (
    SELECT line_id, value, regexp_replace(string_split(body, ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label FROM parsed WHERE n_fields >= 4
)
SELECT line_id, label, value FROM labelled WHERE label IN ('Accounts', 'HR')
