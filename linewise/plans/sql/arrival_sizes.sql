-- Size of every arrival of note files.
SELECT loaded_at,
       count(DISTINCT source_file) AS n_files,
       count(*) AS n_lines,
       count(*) FILTER (WHERE value = '') AS n_empty,
       max(length(value)) AS longest
FROM text_lines
GROUP BY loaded_at
