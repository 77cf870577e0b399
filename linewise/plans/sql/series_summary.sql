-- Count, minimum, maximum and mean of the non-null values per series.
SELECT series, count(value) AS n, min(value) AS min_value, max(value) AS max_value,
       CASE WHEN count(value) > 0 THEN sum(value) / count(value) ELSE 'nan'::DOUBLE END AS mean
FROM readings GROUP BY 1
