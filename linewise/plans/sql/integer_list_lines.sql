-- Each map entry as key: [v1, v2, ...], null elements as null, a null list as null.
SELECT entry_id,
       entry_key || ': ' || CASE WHEN "values" IS NULL THEN 'null'
            ELSE '[' || coalesce(array_to_string(list_transform("values", lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', '), '') || ']' END AS line
FROM int_lists
