WITH pairs AS (SELECT userId, movieId, avg(rating) AS r FROM train_snapshot GROUP BY userId, movieId),
centred AS (SELECT userId, movieId, r - avg(r) OVER (PARTITION BY userId) AS d FROM pairs),
sims AS (
    SELECT a.movieId, b.movieId AS neighbourId, count(*) AS n,
           sum(a.d * b.d) / (sqrt(sum(a.d * a.d) * sum(b.d * b.d)) + 5) AS similarity
    FROM centred a JOIN centred b ON a.userId = b.userId AND a.movieId <> b.movieId
    GROUP BY a.movieId, b.movieId
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY round(similarity, 9) DESC, neighbourId) AS rank
    FROM sims
)
SELECT movieId, CAST(rank AS INTEGER) AS rank, neighbourId, n,
       CASE WHEN abs(similarity) < 1e-9 THEN 0 ELSE similarity END AS similarity
FROM ranked WHERE rank <= 10
