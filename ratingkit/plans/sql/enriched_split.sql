-- Shared block: the seeded stratified hold-out of the valid enriched ratings
-- and its warm split, as CTE split_rows(..., split).
enriched AS (
    SELECT r.userId, r.movieId, r.rating, r.timestamp, m.title, m.genres,
           CASE WHEN length(m.title) >= 2 AND regexp_full_match(substr(m.title, greatest(1, length(m.title) - 4), length(m.title) - greatest(1, length(m.title) - 4)), '[0-9]+') THEN TRY_CAST(substr(m.title, greatest(1, length(m.title) - 4), length(m.title) - greatest(1, length(m.title) - 4)) AS INTEGER) END AS year
    FROM (SELECT * FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL AND coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false)) r LEFT JOIN movies m ON m.movieId = r.movieId
),
cuts AS (
    SELECT list_sort(list_distinct(list_value(quantile_cont(rating, 0.0), quantile_cont(rating, 0.25),
                                              quantile_cont(rating, 0.5), quantile_cont(rating, 0.75),
                                              quantile_cont(rating, 1.0)))) AS cuts
    FROM enriched
),
keyed AS (
    SELECT e.*,
           (SELECT count(*) FROM (SELECT unnest(c.cuts[2:len(c.cuts) - 1]) AS cut) WHERE e.rating > cut) AS stratum,
           md5(concat_ws(':', '1', e.userId, e.movieId, CAST(round(e.rating * 2) AS BIGINT), e.timestamp)) AS h
    FROM enriched e CROSS JOIN cuts c
),
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, userId, movieId, rating, timestamp, title, genres, year) AS rk,
           count(*) OVER (PARTITION BY stratum) AS n_s
    FROM keyed
),
rest AS (SELECT * FROM flagged WHERE rk > ceil(0.1 * n_s)),
held AS (SELECT * FROM flagged WHERE rk <= ceil(0.1 * n_s)),
split_rows AS (
    SELECT userId, movieId, rating, timestamp, title, genres, year, 'train' AS split FROM rest
    UNION ALL
    SELECT userId, movieId, rating, timestamp, title, genres, year,
           CASE WHEN movieId IN (SELECT movieId FROM rest) AND userId IN (SELECT userId FROM rest)
                THEN 'validation' ELSE 'train' END
    FROM held
)
