WITH @model_rows@,
grid AS (SELECT CAST(range AS DOUBLE) AS lam FROM range(0, 11)),
@bias_fit@
SELECT 'movies users years' AS model, lam AS "lambda", rmse_3 AS rmse FROM scores WHERE lam = 1
UNION ALL
SELECT 'movies users years genres', lam, rmse_4 FROM scores
