WITH @model_rows@,
relevant AS (
    SELECT DISTINCT userId, movieId FROM va
    WHERE rating >= 4 AND NOT EXISTS (SELECT 1 FROM tr WHERE tr.userId = va.userId AND tr.movieId = va.movieId)
),
counts AS (
    SELECT movieId, count(*) AS c FROM tr WHERE movieId IN (SELECT movieId FROM movies) GROUP BY movieId
),
popular AS (
    SELECT u.userId, counts.movieId
    FROM (SELECT DISTINCT userId FROM relevant) u CROSS JOIN counts
    WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.userId = u.userId AND tr.movieId = counts.movieId)
    QUALIFY row_number() OVER (PARTITION BY u.userId ORDER BY c DESC, counts.movieId) <= 10
),
lists AS (
    SELECT 'effects' AS model, userId, movieId FROM (@recommend_for_users@)
    UNION ALL
    SELECT 'popular', userId, movieId FROM popular
),
per_user AS (
    SELECT m.model, r.userId, count(l.movieId) AS hits, count(*) AS n
    FROM relevant r CROSS JOIN (VALUES ('effects'), ('popular')) m(model)
    LEFT JOIN lists l ON l.model = m.model AND l.userId = r.userId AND l.movieId = r.movieId
    GROUP BY m.model, r.userId
)
SELECT model, count(*) AS users, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(hits / 10.0) AS precision, avg(hits / CAST(n AS DOUBLE)) AS recall
FROM per_user GROUP BY model
