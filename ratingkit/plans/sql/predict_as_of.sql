WITH valid AS (
    SELECT userId, movieId, timestamp, rating, CAST(floor(timestamp / 86400.0) AS BIGINT) AS day
    FROM ratings
    WHERE movieId IS NOT NULL AND timestamp IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
means AS (
    SELECT d.day, avg(e.rating) AS mu
    FROM (SELECT DISTINCT day FROM valid) d
    LEFT JOIN (SELECT day, rating FROM valid) e ON e.day < d.day
    GROUP BY d.day
),
movies_then AS (
    SELECT k.movieId, k.day, m.mu, coalesce(sum(e.rating - m.mu) / (count(e.rating) + 5), 0) AS b_i
    FROM (SELECT DISTINCT movieId, day FROM valid) k
    JOIN means m ON m.day = k.day
    LEFT JOIN valid e ON e.movieId = k.movieId AND e.day < k.day
    GROUP BY k.movieId, k.day, m.mu
),
scored AS (SELECT v.*, t.mu, t.b_i FROM valid v JOIN movies_then t ON t.movieId = v.movieId AND t.day = v.day),
users_then AS (
    SELECT k.userId, k.day, coalesce(sum(e.rating - e.mu - e.b_i) / (count(e.mu) + 5), 0) AS b_u
    FROM (SELECT DISTINCT userId, day FROM valid) k
    LEFT JOIN scored e ON e.userId = k.userId AND e.day < k.day
    GROUP BY k.userId, k.day
)
SELECT s.userId, s.movieId, s.timestamp, s.rating, s.mu + s.b_i + u.b_u AS prediction
FROM scored s JOIN users_then u ON u.userId = s.userId AND u.day = s.day
