-- Mean whole-number score per subject over lines with at least two fields.
WITH parsed AS (
    SELECT CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields,
           string_split(rtrim(value, ','), ',') AS fields
    FROM score_lines
)
SELECT fields[1] AS subject, count(*) AS n, avg(CAST(fields[2] AS DOUBLE)) AS mean
FROM parsed
WHERE n_fields >= 2 AND regexp_full_match(fields[2], '-?[0-9]+')
GROUP BY 1
