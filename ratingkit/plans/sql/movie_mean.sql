SELECT movieId, avg(rating) AS movie_mean FROM train_snapshot GROUP BY movieId
