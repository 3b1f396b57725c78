WITH q AS (
    SELECT list_distinct(list_value(quantile_cont(rating, 0.0), quantile_cont(rating, 0.25),
                                    quantile_cont(rating, 0.5), quantile_cont(rating, 0.75),
                                    quantile_cont(rating, 1.0))) AS cuts
    FROM train_snapshot
),
c AS (SELECT list_sort(cuts) AS cuts FROM q),
keyed AS (
    SELECT t.*,
           (SELECT count(*) FROM (SELECT unnest(c.cuts[2:len(c.cuts) - 1]) AS cut) WHERE t.rating > cut) AS stratum,
           md5(concat_ws(':', '1', t.userId, t.movieId, CAST(round(t.rating * 2) AS BIGINT), t.timestamp)) AS h
    FROM train_snapshot t CROSS JOIN c
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, userId, movieId, rating, timestamp, title, genres) AS rk,
           count(*) OVER (PARTITION BY stratum) AS n
    FROM keyed
)
SELECT userId, movieId, rating, timestamp, title, genres, rk <= ceil(0.1 * n) AS held_out FROM ranked
