WITH @model_rows@,
grid AS (SELECT 1.0::DOUBLE AS lam),
@bias_fit@
SELECT lam AS "lambda", rmse_3 AS rmse FROM scores
