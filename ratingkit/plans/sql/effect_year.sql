WITH @model_rows@,
grid AS (SELECT 0.0::DOUBLE AS lam),
@bias_fit@
SELECT year, n, b_y FROM by_year
