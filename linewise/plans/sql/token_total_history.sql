-- Space-separated tokens in the note lines of each arrival and all earlier ones.
WITH arrivals AS (
    SELECT loaded_at,
           sum(CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS n
    FROM text_lines
    GROUP BY loaded_at
), totals AS (
    SELECT loaded_at, CAST(sum(n) OVER (ORDER BY loaded_at) AS BIGINT) AS n_tokens FROM arrivals
)
SELECT loaded_at, n_tokens, CAST(n_tokens AS VARCHAR) AS line FROM totals
