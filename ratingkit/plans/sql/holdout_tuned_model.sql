WITH @model_rows@,
grid AS (SELECT CAST(range AS DOUBLE) AS lam FROM range(0, 11)),
@bias_fit@,
half_cuts AS (
    SELECT list_sort(list_distinct(list_value(quantile_cont(rating, 0.0), quantile_cont(rating, 0.25),
                                              quantile_cont(rating, 0.5), quantile_cont(rating, 0.75),
                                              quantile_cont(rating, 1.0)))) AS cuts
    FROM va
),
half_keyed AS (
    SELECT v.*,
           (SELECT count(*) FROM (SELECT unnest(c.cuts[2:len(c.cuts) - 1]) AS cut) WHERE v.rating > cut) AS stratum,
           md5(concat_ws(':', '1', v.userId, v.movieId, CAST(round(v.rating * 2) AS BIGINT), v.timestamp)) AS h
    FROM va v CROSS JOIN half_cuts c
),
halves AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, userId, movieId, rating, timestamp,
                                 title NULLS FIRST, genres NULLS FIRST)
              <= ceil(0.5 * count(*) OVER (PARTITION BY stratum)) AS is_test
    FROM half_keyed
),
hp AS (
    SELECT g.lam, h.rating, h.is_test, mu.mu, bi.b_i, bu.b_u, by_year.b_y, bg.b_g
    FROM halves h CROSS JOIN grid g CROSS JOIN mu
    LEFT JOIN bi ON bi.lam = g.lam AND bi.movieId IS NOT DISTINCT FROM h.movieId
    LEFT JOIN bu ON bu.lam = g.lam AND bu.userId IS NOT DISTINCT FROM h.userId
    LEFT JOIN by_year ON by_year.lam = g.lam AND by_year.year IS NOT DISTINCT FROM h.year
    LEFT JOIN bg ON bg.lam = g.lam AND bg.genres IS NOT DISTINCT FROM h.genres
),
sc AS (
    SELECT lam, is_test,
           CASE WHEN count(*) = count(mu + b_i + b_u + b_y + b_g)
                THEN sqrt(avg(power(rating - (mu + b_i + b_u + b_y + b_g), 2))) END AS rmse,
           count(*) AS n
    FROM hp GROUP BY lam, is_test
),
best AS (
    SELECT lam, rmse, n FROM sc WHERE NOT is_test AND rmse IS NOT NULL AND NOT isnan(rmse)
    ORDER BY rmse, lam LIMIT 1
)
SELECT best.lam AS "lambda", best.rmse AS tune_rmse, t.rmse AS test_rmse, best.n AS n_tune, t.n AS n_test
FROM best LEFT JOIN sc t ON t.is_test AND t.lam = best.lam
