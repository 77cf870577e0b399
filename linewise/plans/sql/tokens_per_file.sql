-- Lines and tokens per note file.
SELECT source_file, count(*) AS n_lines, CAST(sum(CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS BIGINT) AS n_tokens
FROM text_lines GROUP BY 1
