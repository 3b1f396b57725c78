WITH s AS (SELECT min(rating) AS m, max(rating) AS mx, 0.5 AS w FROM train_snapshot),
b AS (
    SELECT greatest(ceil(rating / s.w - 0.5 - 1e-8), floor(s.m / s.w + 0.5))::BIGINT AS k
    FROM train_snapshot CROSS JOIN s
),
c AS (SELECT k, count(*) AS n FROM b GROUP BY k),
ks AS (
    SELECT unnest(range(greatest(ceil(m / w - 0.5 - 1e-8), floor(m / w + 0.5))::BIGINT,
                        greatest(ceil(mx / w - 0.5 - 1e-8), floor(m / w + 0.5))::BIGINT + 1)) AS k, w
    FROM s
)
SELECT (ks.k - 0.5) * ks.w AS bin_lo, (ks.k + 0.5) * ks.w AS bin_hi, ks.k * ks.w AS bin_center,
       coalesce(c.n, 0) AS n
FROM ks LEFT JOIN c ON c.k = ks.k
