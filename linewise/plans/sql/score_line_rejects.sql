-- Score lines with fewer than two fields, or whose field 1 is not a whole number.
WITH parsed AS (
    SELECT line_id, value,
           CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields,
           string_split(rtrim(value, ','), ',') AS fields
    FROM score_lines
)
SELECT line_id, value,
       CASE WHEN n_fields < 2 THEN 'fields' ELSE 'score' END AS reason
FROM parsed
WHERE n_fields < 2 OR NOT regexp_full_match(fields[2], '-?[0-9]+')
