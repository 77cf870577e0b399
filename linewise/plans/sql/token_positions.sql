-- One row per token of every note line, with its 0-based position.
WITH listed AS (SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines),
positions AS (SELECT line_id, toks, unnest(generate_series(1, len(toks))) AS pos FROM listed)
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, toks[pos] AS token FROM positions
