WITH r AS (
    SELECT userId, movieId, year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS year
    FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
      AND coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false)
),
fu AS (SELECT userId, min(year) AS fu FROM r GROUP BY userId),
fm AS (SELECT movieId, min(year) AS fm FROM r GROUP BY movieId),
f AS (
    SELECT r.year, fu.fu = r.year AS new_user, fm.fm = r.year AS new_movie
    FROM r JOIN fu USING (userId) JOIN fm USING (movieId)
)
SELECT year, count(*) AS n,
       avg(CASE WHEN new_user THEN 1.0 ELSE 0.0 END) AS new_user_share,
       avg(CASE WHEN new_movie THEN 1.0 ELSE 0.0 END) AS new_movie_share,
       avg(CASE WHEN new_user OR new_movie THEN 1.0 ELSE 0.0 END) AS cold_share
FROM f GROUP BY year
