SELECT userId, movieId, rating, timestamp, title, genres, CASE WHEN length(title) >= 2 AND regexp_full_match(substr(title, greatest(1, length(title) - 4), length(title) - greatest(1, length(title) - 4)), '[0-9]+') THEN TRY_CAST(substr(title, greatest(1, length(title) - 4), length(title) - greatest(1, length(title) - 4)) AS INTEGER) END AS year
FROM train_snapshot
ORDER BY userId, movieId, timestamp, rating
LIMIT 6
