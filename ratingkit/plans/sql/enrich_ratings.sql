SELECT r.userId, r.movieId, r.rating, r.timestamp, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON m.movieId = r.movieId
