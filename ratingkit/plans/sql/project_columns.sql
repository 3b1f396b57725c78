SELECT userId, movieId, rating, CASE WHEN length(title) >= 2 AND regexp_full_match(substr(title, greatest(1, length(title) - 4), length(title) - greatest(1, length(title) - 4)), '[0-9]+') THEN TRY_CAST(substr(title, greatest(1, length(title) - 4), length(title) - greatest(1, length(title) - 4)) AS INTEGER) END AS year,
       rating - (SELECT avg(rating) FROM train_snapshot) AS residual
FROM train_snapshot
