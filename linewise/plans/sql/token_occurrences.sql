-- Occurrences of each distinct token over all note lines.
WITH listed AS (SELECT CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines)
SELECT token, count(*) AS n FROM (SELECT unnest(toks) AS token FROM listed) GROUP BY 1
