SELECT movieId, count(*) AS n FROM train_snapshot GROUP BY movieId
