-- Score lines per text before the first comma.
SELECT split_part(value, ',', 1) AS subject, count(*) AS n FROM score_lines GROUP BY 1
