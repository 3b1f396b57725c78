WITH v AS (
    SELECT 'per_user' AS series, log10(count(*)) AS x FROM train_snapshot GROUP BY userId
    UNION ALL
    SELECT 'per_movie', log10(count(*)) FROM train_snapshot GROUP BY movieId
),
s AS (
    SELECT series, min(x) AS m, max(x) AS mx,
           CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 29 ELSE 0.1 END AS w
    FROM v GROUP BY series
),
b AS (
    SELECT v.series, greatest(ceil(v.x / s.w - 0.5 - 1e-8), floor(s.m / s.w + 0.5))::BIGINT AS k
    FROM v JOIN s USING (series)
),
c AS (SELECT series, k, count(*) AS n FROM b GROUP BY series, k),
ks AS (
    SELECT series, w, unnest(range(greatest(ceil(m / w - 0.5 - 1e-8), floor(m / w + 0.5))::BIGINT,
                                   greatest(ceil(mx / w - 0.5 - 1e-8), floor(m / w + 0.5))::BIGINT + 1)) AS k
    FROM s
)
SELECT ks.series, power(10, (ks.k - 0.5) * ks.w) AS bin_lo, power(10, (ks.k + 0.5) * ks.w) AS bin_hi,
       power(10, ks.k * ks.w) AS bin_center, coalesce(c.n, 0) AS n
FROM ks LEFT JOIN c ON c.series = ks.series AND c.k = ks.k
