WITH titled AS (SELECT movieId, trim(title, chr(32) || chr(9) || chr(13) || chr(10)) AS title FROM movies),
films AS (
    SELECT movieId, CASE WHEN title = '' THEN movieId ELSE min(movieId) OVER (PARTITION BY title) END AS film
    FROM titled
)
SELECT r.userId, coalesce(f.film, r.movieId) AS movieId, r.rating, r.timestamp, r.movieId AS listedId
FROM ratings r LEFT JOIN films f ON f.movieId = r.movieId
