WITH @model_rows@,
grid AS (SELECT 0.0::DOUBLE AS lam),
@bias_fit@
SELECT rmse_4 AS rmse, n FROM scores
