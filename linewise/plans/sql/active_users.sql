-- Distinct users with an event per calendar day and month.
WITH seen AS (
    SELECT user_id, CAST(ts AS DATE) AS day FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT 'day' AS period, day AS start, count(DISTINCT user_id) AS n_users FROM seen GROUP BY day
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), count(DISTINCT user_id) FROM seen GROUP BY 2
