-- Click and view events per trimmed type and user, named u<user_id>.
WITH labelled AS (
    SELECT regexp_replace(event_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label,
           'u' || coalesce(CAST(user_id AS VARCHAR), '') AS name
    FROM events WHERE event_type IS NOT NULL
)
SELECT label, name, count(*) AS n, label || ', ' || name || ': ' || count(*) AS line
FROM labelled WHERE label IN ('click', 'view') GROUP BY 1, 2
