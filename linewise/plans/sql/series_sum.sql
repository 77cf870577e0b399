-- Sum of the non-null values per series (0.0 when none) and all its rows.
SELECT series, coalesce(sum(value), 0.0) AS total, count(*) AS n_rows FROM readings GROUP BY 1
