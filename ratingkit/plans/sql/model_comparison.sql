WITH @model_rows@,
grid AS (SELECT CAST(range AS DOUBLE) AS lam FROM range(0, 11)),
@bias_fit@,
first_fit AS (SELECT * FROM scores WHERE lam = 0),
best AS (
    SELECT rmse_4 FROM scores WHERE rmse_4 IS NOT NULL AND NOT isnan(rmse_4)
    ORDER BY rmse_4, lam LIMIT 1
)
SELECT 1 AS step, 'Mean' AS model, rmse_0 AS rmse FROM first_fit
UNION ALL SELECT 2, 'movies', rmse_1 FROM first_fit
UNION ALL SELECT 3, 'movies users', rmse_2 FROM first_fit
UNION ALL SELECT 4, 'movies users years', rmse_3 FROM first_fit
UNION ALL SELECT 5, 'movies users years genres', rmse_4 FROM first_fit
UNION ALL SELECT 6, 'movies users years genres regular', rmse_4 FROM best
