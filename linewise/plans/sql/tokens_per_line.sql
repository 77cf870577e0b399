-- Space-separated tokens of each note line.
SELECT line_id, CAST(CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END AS INTEGER) AS n_tokens FROM text_lines
