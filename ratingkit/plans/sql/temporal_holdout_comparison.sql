WITH enriched AS (
    SELECT r.userId, r.movieId, r.rating, r.timestamp, m.title, m.genres,
           CASE WHEN length(m.title) >= 2 AND regexp_full_match(substr(m.title, greatest(1, length(m.title) - 4), length(m.title) - greatest(1, length(m.title) - 4)), '[0-9]+') THEN TRY_CAST(substr(m.title, greatest(1, length(m.title) - 4), length(m.title) - greatest(1, length(m.title) - 4)) AS INTEGER) END AS year,
           year(DATE '1970-01-01' + CAST(floor(r.timestamp / 86400) AS INTEGER)) AS rating_year
    FROM (SELECT * FROM ratings
          WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
            AND coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false)) r
    LEFT JOIN movies m ON m.movieId = r.movieId
),
rest AS (SELECT * FROM enriched WHERE rating_year < (SELECT max(rating_year) FROM enriched)),
held AS (SELECT * FROM enriched WHERE rating_year = (SELECT max(rating_year) FROM enriched)),
split_rows AS (
    SELECT userId, movieId, rating, timestamp, title, genres, year, 'train' AS split FROM rest
    UNION ALL
    SELECT userId, movieId, rating, timestamp, title, genres, year,
           CASE WHEN movieId IN (SELECT movieId FROM rest) AND userId IN (SELECT userId FROM rest)
                THEN 'validation' ELSE 'train' END
    FROM held
),
tr AS (SELECT * FROM split_rows WHERE split = 'train'),
va AS (SELECT * FROM split_rows WHERE split = 'validation'),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM tr),
grid AS (SELECT CAST(range AS DOUBLE) AS lam FROM range(0, 11)),
@bias_fit@,
first_fit AS (SELECT * FROM scores WHERE lam = 0),
best AS (
    SELECT rmse_4 FROM scores WHERE rmse_4 IS NOT NULL AND NOT isnan(rmse_4)
    ORDER BY rmse_4, lam LIMIT 1
)
SELECT 1 AS step, 'Mean' AS model, rmse_0 AS rmse FROM first_fit
UNION ALL SELECT 2, 'movies', rmse_1 FROM first_fit
UNION ALL SELECT 3, 'movies users', rmse_2 FROM first_fit
UNION ALL SELECT 4, 'movies users years', rmse_3 FROM first_fit
UNION ALL SELECT 5, 'movies users years genres', rmse_4 FROM first_fit
UNION ALL SELECT 6, 'movies users years genres regular', rmse_4 FROM best
