-- Purchase events per user, named u<user_id>.
SELECT 'u' || coalesce(CAST(user_id AS VARCHAR), '') AS name, count(*) AS n,
       'u' || coalesce(CAST(user_id AS VARCHAR), '') || ': ' || count(*) AS line
FROM events WHERE event_type = 'purchase' GROUP BY 1
