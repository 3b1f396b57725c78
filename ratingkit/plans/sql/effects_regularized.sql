WITH @model_rows@,
grid AS (SELECT 1.0::DOUBLE AS lam),
@bias_fit@
SELECT 'movie' AS effect, CAST(movieId AS VARCHAR) AS key, n, b_i AS value FROM bi
UNION ALL SELECT 'user', CAST(userId AS VARCHAR), n, b_u FROM bu
UNION ALL SELECT 'year', CAST(year AS VARCHAR), n, b_y FROM by_year
UNION ALL SELECT 'genres', genres, n, b_g FROM bg
