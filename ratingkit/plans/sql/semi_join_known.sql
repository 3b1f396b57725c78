SELECT * FROM holdout_snapshot h
WHERE h.movieId IN (SELECT movieId FROM train_snapshot) AND h.userId IN (SELECT userId FROM train_snapshot)
