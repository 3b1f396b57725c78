WITH @model_rows@,
grid AS (SELECT 5.0::DOUBLE AS lam),
@bias_fit@
SELECT CAST(floor(log2(bu.n)) AS INTEGER) AS activity_band,
       CAST(power(2, floor(log2(bu.n))) AS BIGINT) AS min_ratings,
       count(*) AS n,
       CASE WHEN count(*) = count(vp.mu + vp.b_i + vp.b_u + vp.b_y + vp.b_g)
            THEN sqrt(avg(power(vp.rating - (vp.mu + vp.b_i + vp.b_u + vp.b_y + vp.b_g), 2))) END AS rmse
FROM vp LEFT JOIN bu ON bu.userId IS NOT DISTINCT FROM vp.userId
GROUP BY 1, 2
