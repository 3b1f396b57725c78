WITH @model_rows@,
grid AS (SELECT CAST(range AS DOUBLE) * 0.25 AS lam FROM range(0, 41)),
@bias_fit@
SELECT lam AS "lambda", rmse_2 AS rmse FROM scores
