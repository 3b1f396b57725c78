-- Shared block: the four sequential effects for every lam of a preceding
-- CTE grid(lam), and the validation rows vp with their effects per lam.
bi AS (
    SELECT g.lam, tr.movieId, count(*) AS n,
           sum(tr.rating - mu.mu) / (count(*) + g.lam) AS b_i
    FROM tr CROSS JOIN mu CROSS JOIN grid g
    GROUP BY g.lam, tr.movieId
),
t1 AS (
    SELECT g.lam, tr.*, bi.b_i
    FROM tr CROSS JOIN grid g
    JOIN bi ON bi.lam = g.lam AND bi.movieId IS NOT DISTINCT FROM tr.movieId
),
bu AS (
    SELECT t1.lam, t1.userId, count(*) AS n,
           sum(t1.rating - mu.mu - t1.b_i) / (count(*) + t1.lam) AS b_u
    FROM t1 CROSS JOIN mu
    GROUP BY t1.lam, t1.userId
),
t2 AS (
    SELECT t1.*, bu.b_u
    FROM t1 JOIN bu ON bu.lam = t1.lam AND bu.userId IS NOT DISTINCT FROM t1.userId
),
by_year AS (
    SELECT t2.lam, t2.year, count(*) AS n,
           sum(t2.rating - mu.mu - t2.b_i - t2.b_u) / (count(*) + t2.lam) AS b_y
    FROM t2 CROSS JOIN mu
    GROUP BY t2.lam, t2.year
),
t3 AS (
    SELECT t2.*, by_year.b_y
    FROM t2 JOIN by_year ON by_year.lam = t2.lam AND by_year.year IS NOT DISTINCT FROM t2.year
),
bg AS (
    SELECT t3.lam, t3.genres, count(*) AS n,
           sum(t3.rating - mu.mu - t3.b_i - t3.b_u - t3.b_y) / (count(*) + t3.lam) AS b_g
    FROM t3 CROSS JOIN mu
    GROUP BY t3.lam, t3.genres
),
vp AS (
    SELECT g.lam, va.*, mu.mu, bi.b_i, bu.b_u, by_year.b_y, bg.b_g
    FROM va CROSS JOIN grid g CROSS JOIN mu
    LEFT JOIN bi ON bi.lam = g.lam AND bi.movieId IS NOT DISTINCT FROM va.movieId
    LEFT JOIN bu ON bu.lam = g.lam AND bu.userId IS NOT DISTINCT FROM va.userId
    LEFT JOIN by_year ON by_year.lam = g.lam AND by_year.year IS NOT DISTINCT FROM va.year
    LEFT JOIN bg ON bg.lam = g.lam AND bg.genres IS NOT DISTINCT FROM va.genres
),
scores AS (
    SELECT lam,
           CASE WHEN count(*) = count(mu) THEN sqrt(avg(power(rating - mu, 2))) END AS rmse_0,
           CASE WHEN count(*) = count(mu + b_i) THEN sqrt(avg(power(rating - (mu + b_i), 2))) END AS rmse_1,
           CASE WHEN count(*) = count(mu + b_i + b_u)
                THEN sqrt(avg(power(rating - (mu + b_i + b_u), 2))) END AS rmse_2,
           CASE WHEN count(*) = count(mu + b_i + b_u + b_y)
                THEN sqrt(avg(power(rating - (mu + b_i + b_u + b_y), 2))) END AS rmse_3,
           CASE WHEN count(*) = count(mu + b_i + b_u + b_y + b_g)
                THEN sqrt(avg(power(rating - (mu + b_i + b_u + b_y + b_g), 2))) END AS rmse_4,
           count(*) AS n
    FROM vp
    GROUP BY lam
)
