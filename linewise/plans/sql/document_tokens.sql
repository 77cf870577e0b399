-- Tokens over every line of every document text, texts cut at line feeds.
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL)
SELECT CAST(coalesce(sum(CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END), 0) AS BIGINT) AS n_tokens,
       CAST(CAST(coalesce(sum(CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END), 0) AS BIGINT) AS VARCHAR) AS line
FROM lines
