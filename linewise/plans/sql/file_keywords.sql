-- The ten tokens with the highest n * ln(files / files with the token) per note file.
WITH tokens AS (
    SELECT source_file, unnest(string_split(value, ' ')) AS token FROM text_lines
), counts AS (
    SELECT source_file, token, count(*) AS n FROM tokens WHERE token <> '' GROUP BY 1, 2
), scored AS (
    SELECT source_file, token, n, count(*) OVER (PARTITION BY token) AS n_files FROM counts
), ranked AS (
    SELECT *, n * ln((SELECT count(DISTINCT source_file) FROM text_lines) / n_files) AS score FROM scored
)
SELECT source_file,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY round(score, 9) DESC, token) AS INTEGER) AS rank,
       token, n, n_files, score
FROM ranked
QUALIFY rank <= 10
