SELECT r.userId, r.movieId, r.rating, r.timestamp, m.title, m.genres,
       CASE WHEN length(m.title) >= 2 AND regexp_full_match(substr(m.title, greatest(1, length(m.title) - 4), length(m.title) - greatest(1, length(m.title) - 4)), '[0-9]+') THEN TRY_CAST(substr(m.title, greatest(1, length(m.title) - 4), length(m.title) - greatest(1, length(m.title) - 4)) AS INTEGER) END AS year
FROM (SELECT * FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL AND coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false)) r LEFT JOIN movies m ON m.movieId = r.movieId
