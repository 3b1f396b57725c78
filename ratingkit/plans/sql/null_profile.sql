SELECT coalesce(bool_or(userId IS NULL), false) AS userId,
       coalesce(bool_or(movieId IS NULL), false) AS movieId,
       coalesce(bool_or(rating IS NULL OR isnan(rating)), false) AS rating,
       coalesce(bool_or(timestamp IS NULL), false) AS timestamp
FROM ratings
