WITH @model_rows@,
grid AS (SELECT CAST(range AS DOUBLE) AS lam FROM range(0, 11)),
@bias_fit@,
best AS (
    SELECT lam FROM scores WHERE rmse_4 IS NOT NULL AND NOT isnan(rmse_4)
    ORDER BY rmse_4, lam LIMIT 1
)
SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS key, n, mu AS value FROM mu
UNION ALL SELECT 'movie', CAST(movieId AS VARCHAR), n, b_i FROM bi WHERE lam = (SELECT lam FROM best)
UNION ALL SELECT 'user', CAST(userId AS VARCHAR), n, b_u FROM bu WHERE lam = (SELECT lam FROM best)
UNION ALL SELECT 'year', CAST(year AS VARCHAR), n, b_y FROM by_year WHERE lam = (SELECT lam FROM best)
UNION ALL SELECT 'genres', genres, n, b_g FROM bg WHERE lam = (SELECT lam FROM best)
