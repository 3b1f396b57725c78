WITH @model_rows@,
grid AS (SELECT 5.0::DOUBLE AS lam),
@bias_fit@,
residuals AS (
    SELECT t2.userId, t2.movieId, avg(t2.rating - mu.mu - t2.b_i - t2.b_u) AS e
    FROM t2 CROSS JOIN mu GROUP BY t2.userId, t2.movieId
),
sims AS (
    SELECT a.movieId, b.movieId AS neighbourId,
           sum(a.e * b.e) / (sqrt(sum(a.e * a.e) * sum(b.e * b.e)) + 5) AS s
    FROM residuals a JOIN residuals b ON a.userId = b.userId AND a.movieId <> b.movieId
    GROUP BY a.movieId, b.movieId
),
near AS (
    SELECT w.userId, w.movieId, sum(s.s * r.e) / (sum(s.s) + 5) AS near
    FROM (SELECT DISTINCT userId, movieId FROM vp) w
    JOIN residuals r ON r.userId = w.userId
    JOIN sims s ON s.movieId = w.movieId AND s.neighbourId = r.movieId AND s.s > 0
    GROUP BY w.userId, w.movieId
)
SELECT vp.userId, vp.movieId, vp.timestamp, vp.rating, vp.mu + vp.b_i + vp.b_u + coalesce(near.near, 0) AS prediction
FROM vp LEFT JOIN near ON near.userId = vp.userId AND near.movieId = vp.movieId
