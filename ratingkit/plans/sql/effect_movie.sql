WITH @model_rows@,
grid AS (SELECT 0.0::DOUBLE AS lam),
@bias_fit@
SELECT movieId, n, b_i FROM bi
