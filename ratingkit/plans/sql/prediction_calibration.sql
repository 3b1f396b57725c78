WITH @model_rows@,
grid AS (SELECT CAST(range AS DOUBLE) AS lam FROM range(0, 11)),
@bias_fit@,
best AS (SELECT lam FROM scores WHERE rmse_4 IS NOT NULL AND NOT isnan(rmse_4) ORDER BY rmse_4, lam LIMIT 1),
p AS (SELECT vp.rating, vp.mu + vp.b_i + vp.b_u + vp.b_y + vp.b_g AS prediction FROM vp JOIN best ON best.lam = vp.lam),
cuts AS (
    SELECT DISTINCT unnest(quantile_cont(prediction, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS cut FROM p
),
binned AS (
    SELECT p.rating, p.prediction, greatest(1, (SELECT count(*) FROM cuts WHERE cut < p.prediction)) AS bin FROM p
)
SELECT CAST(row_number() OVER (ORDER BY bin) AS INTEGER) AS bin, count(*) AS n, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, sqrt(avg(power(rating - prediction, 2))) AS rmse
FROM binned GROUP BY binned.bin
