WITH kept AS (
    SELECT * FROM holdout_snapshot h
    WHERE h.movieId IN (SELECT movieId FROM train_snapshot) AND h.userId IN (SELECT userId FROM train_snapshot)
)
SELECT * FROM holdout_snapshot h
WHERE NOT EXISTS (
    SELECT 1 FROM kept k
    WHERE k.userId IS NOT DISTINCT FROM h.userId AND k.movieId IS NOT DISTINCT FROM h.movieId
      AND k.rating IS NOT DISTINCT FROM h.rating AND k.timestamp IS NOT DISTINCT FROM h.timestamp
      AND k.title IS NOT DISTINCT FROM h.title AND k.genres IS NOT DISTINCT FROM h.genres)
