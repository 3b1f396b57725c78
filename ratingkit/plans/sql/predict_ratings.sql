WITH @model_rows@,
grid AS (SELECT 0.0::DOUBLE AS lam),
@bias_fit@
SELECT userId, movieId, timestamp, rating, mu + b_i + b_u + b_y + b_g AS prediction FROM vp
