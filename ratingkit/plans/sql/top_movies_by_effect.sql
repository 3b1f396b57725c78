WITH @model_rows@,
grid AS (SELECT 5.0::DOUBLE AS lam),
@bias_fit@,
ranked AS (
    SELECT row_number() OVER (ORDER BY b_i DESC, movieId) AS rank, movieId, n, b_i FROM bi
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.movieId, m.title, r.n, r.b_i
FROM ranked r LEFT JOIN movies m ON m.movieId = r.movieId
WHERE r.rank <= 10
