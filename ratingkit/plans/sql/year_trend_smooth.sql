WITH pts AS (
    SELECT CAST(year AS DOUBLE) AS px, avg(rating) AS py
    FROM (SELECT rating, CASE WHEN length(title) >= 2 AND regexp_full_match(substr(title, greatest(1, length(title) - 4), length(title) - greatest(1, length(title) - 4)), '[0-9]+') THEN TRY_CAST(substr(title, greatest(1, length(title) - 4), length(title) - greatest(1, length(title) - 4)) AS INTEGER) END AS year FROM train_snapshot)
    WHERE year IS NOT NULL GROUP BY year
),
info AS (SELECT min(px) AS lo, max(px) AS hi, count(*) AS n, floor(0.75 * count(*)) AS q FROM pts),
grid AS (
    SELECT CASE WHEN i = 79 THEN hi ELSE lo + i * ((hi - lo) / 79) END AS x0
    FROM info CROSS JOIN (SELECT unnest(range(0, 80)) AS i)
),
pairs AS (
    SELECT g.x0, p.px, p.py, abs(p.px - g.x0) AS d,
           row_number() OVER (PARTITION BY g.x0 ORDER BY abs(p.px - g.x0)) AS rk
    FROM grid g CROSS JOIN pts p
),
h AS (SELECT x0, max(CASE WHEN rk = (SELECT q FROM info) THEN d END) AS h FROM pairs GROUP BY x0),
wts AS (
    SELECT p.x0, p.py,
           CASE WHEN h.h > 0 THEN (p.px - p.x0) / h.h END AS u
    FROM pairs p JOIN h USING (x0)
),
ww AS (
    SELECT x0, py, coalesce(u, 0) AS u,
           CASE WHEN u IS NOT NULL AND abs(u) < 1 THEN power(1 - power(abs(u), 3), 3) ELSE 0 END AS w
    FROM wts
),
s AS (
    SELECT x0,
           sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * power(u, 3)) AS s3,
           sum(w * power(u, 4)) AS s4, sum(w * py) AS t0, sum(w * py * u) AS t1,
           sum(w * py * u * u) AS t2, sum(CASE WHEN w > 0 THEN 1 ELSE 0 END) AS nw
    FROM ww GROUP BY x0
),
d AS (
    SELECT x0, nw,
           s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
           t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS det0
    FROM s
)
SELECT x0 AS x, CASE WHEN nw >= 3 AND det <> 0 THEN det0 / det END AS fit FROM d
