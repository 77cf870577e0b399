-- Sum and count of the non-null elements of each stored list; nulls for a null list.
SELECT entry_id, map_id, entry_key,
       CASE WHEN "values" IS NULL THEN NULL
            ELSE CAST(coalesce(list_sum(list_transform("values", lambda x: CAST(x AS BIGINT))), 0) AS BIGINT) END AS total,
       CASE WHEN "values" IS NULL THEN NULL
            ELSE CAST(len(list_filter("values", lambda x: x IS NOT NULL)) AS INTEGER) END AS n
FROM int_lists
