-- Space-separated tokens over all note lines, trailing empty pieces dropped.
SELECT CAST(coalesce(sum(CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END), 0) AS BIGINT) AS n_tokens,
       CAST(CAST(coalesce(sum(CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END), 0) AS BIGINT) AS VARCHAR) AS line
FROM text_lines
