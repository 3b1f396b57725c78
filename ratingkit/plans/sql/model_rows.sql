-- Shared prelude: training rows tr (saved train plus cold held-out rows) and
-- warm validation rows va, both with the release year; mu over tr.
held AS (
    SELECT h.*,
           (h.movieId IN (SELECT movieId FROM train_snapshot)
            AND h.userId IN (SELECT userId FROM train_snapshot)) AS warm
    FROM holdout_snapshot h
),
t_rows AS (
    SELECT userId, movieId, rating, timestamp, title, genres FROM train_snapshot
    UNION ALL
    SELECT userId, movieId, rating, timestamp, title, genres FROM held WHERE NOT warm
),
tr AS (
    SELECT *, CASE WHEN length(title) >= 2
                    AND regexp_full_match(substr(title, greatest(1, length(title) - 4),
                                                 length(title) - greatest(1, length(title) - 4)), '[0-9]+')
                   THEN TRY_CAST(substr(title, greatest(1, length(title) - 4),
                                        length(title) - greatest(1, length(title) - 4)) AS INTEGER) END AS year
    FROM t_rows
),
va AS (
    SELECT userId, movieId, rating, timestamp, title, genres,
           CASE WHEN length(title) >= 2
                 AND regexp_full_match(substr(title, greatest(1, length(title) - 4),
                                              length(title) - greatest(1, length(title) - 4)), '[0-9]+')
                THEN TRY_CAST(substr(title, greatest(1, length(title) - 4),
                                     length(title) - greatest(1, length(title) - 4)) AS INTEGER) END AS year
    FROM held WHERE warm
),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM tr)
