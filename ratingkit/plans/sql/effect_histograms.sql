WITH @model_rows@,
grid AS (SELECT 0.0::DOUBLE AS lam),
@bias_fit@,
v AS (
    SELECT 'b_i' AS series, b_i AS x, 1 AS wt, 10 AS bins FROM bi
    UNION ALL SELECT 'b_u', b_u, n, 30 FROM bu
    UNION ALL SELECT 'b_y', b_y, 1, 30 FROM by_year
    UNION ALL SELECT 'b_g', b_g, 1, 30 FROM bg
),
s AS (
    SELECT series, min(x) AS m, max(x) AS mx,
           CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / (max(bins) - 1) ELSE 0.1 END AS w
    FROM v GROUP BY series
),
b AS (
    SELECT v.series, v.wt, greatest(ceil(v.x / s.w - 0.5 - 1e-8), floor(s.m / s.w + 0.5))::BIGINT AS k
    FROM v JOIN s USING (series)
),
c AS (SELECT series, k, sum(wt) AS n FROM b GROUP BY series, k),
ks AS (
    SELECT series, w, unnest(range(greatest(ceil(m / w - 0.5 - 1e-8), floor(m / w + 0.5))::BIGINT,
                                   greatest(ceil(mx / w - 0.5 - 1e-8), floor(m / w + 0.5))::BIGINT + 1)) AS k
    FROM s
)
SELECT ks.series, (ks.k - 0.5) * ks.w AS bin_lo, (ks.k + 0.5) * ks.w AS bin_hi, ks.k * ks.w AS bin_center,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM ks LEFT JOIN c ON c.series = ks.series AND c.k = ks.k
