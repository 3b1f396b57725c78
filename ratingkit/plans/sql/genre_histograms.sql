WITH labels AS (SELECT unnest(['Drama', 'Comedy', 'Thriller', 'Romance']) AS genre),
v AS (
    SELECT l.genre, t.rating FROM train_snapshot t JOIN labels l ON contains(t.genres, l.genre)
),
s AS (SELECT genre, min(rating) AS m, max(rating) AS mx, 0.5 AS w FROM v GROUP BY genre),
b AS (
    SELECT v.genre, greatest(ceil(v.rating / s.w - 0.5 - 1e-8), floor(s.m / s.w + 0.5))::BIGINT AS k
    FROM v JOIN s USING (genre)
),
c AS (SELECT genre, k, count(*) AS n FROM b GROUP BY genre, k),
ks AS (
    SELECT genre, w, unnest(range(greatest(ceil(m / w - 0.5 - 1e-8), floor(m / w + 0.5))::BIGINT,
                                  greatest(ceil(mx / w - 0.5 - 1e-8), floor(m / w + 0.5))::BIGINT + 1)) AS k
    FROM s
)
SELECT ks.genre, (ks.k - 0.5) * ks.w AS bin_lo, (ks.k + 0.5) * ks.w AS bin_hi, ks.k * ks.w AS bin_center,
       coalesce(c.n, 0) AS n
FROM ks LEFT JOIN c ON c.genre = ks.genre AND c.k = ks.k
