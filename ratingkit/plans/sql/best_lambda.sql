WITH @model_rows@,
grid AS (SELECT CAST(range AS DOUBLE) AS lam FROM range(0, 11)),
@bias_fit@
SELECT lam AS "lambda", rmse_4 AS rmse FROM scores
WHERE rmse_4 IS NOT NULL AND NOT isnan(rmse_4)
ORDER BY rmse_4, lam
LIMIT 1
