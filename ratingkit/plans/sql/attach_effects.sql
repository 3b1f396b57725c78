WITH @model_rows@,
grid AS (SELECT 0.0::DOUBLE AS lam),
@bias_fit@
SELECT userId, movieId, rating, timestamp, year, genres, b_i, b_u, b_y, b_g FROM vp
