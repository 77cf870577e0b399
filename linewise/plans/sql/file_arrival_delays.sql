-- Per file: arrival, lines, lines with a readable d-mm-yyyy day in field 4,
-- first and last such day, and days from the last day to the arrival day.
WITH parsed AS (
    SELECT *,
           rtrim(value, ',') AS body,
           CASE WHEN value = '' THEN 1
                WHEN rtrim(value, ',') = '' THEN 0
                ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields
    FROM dept_lines
), dated AS (
    SELECT source_file, loaded_at,
           CASE WHEN n_fields >= 5 AND regexp_full_match(string_split(body, ',')[5], '[0-9]{1,2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(string_split(body, ',')[5], '%d-%m-%Y') AS DATE) END AS day
    FROM parsed
)
SELECT source_file,
       max(loaded_at) AS loaded_at,
       count(*) AS n_lines,
       count(day) AS n_dated,
       min(day) AS first_day,
       max(day) AS last_day,
       CAST(date_diff('day', max(day), CAST(max(loaded_at) AS DATE)) AS INTEGER) AS days_late
FROM dated
GROUP BY 1
