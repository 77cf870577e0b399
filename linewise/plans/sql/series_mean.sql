-- Count and mean of the non-null values per series; NaN when a series has none.
SELECT series, count(value) AS n,
       CASE WHEN count(value) > 0 THEN sum(value) / count(value) ELSE 'nan'::DOUBLE END AS mean
FROM readings GROUP BY 1
