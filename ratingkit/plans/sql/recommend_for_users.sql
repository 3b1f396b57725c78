WITH @model_rows@,
grid AS (SELECT 5.0::DOUBLE AS lam),
@bias_fit@,
cat AS (
    SELECT movieId, genres,
           CASE WHEN length(title) >= 2
                 AND regexp_full_match(substr(title, greatest(1, length(title) - 4),
                                              length(title) - greatest(1, length(title) - 4)), '[0-9]+')
                THEN TRY_CAST(substr(title, greatest(1, length(title) - 4),
                                     length(title) - greatest(1, length(title) - 4)) AS INTEGER) END AS year
    FROM movies
),
cand AS (
    SELECT cat.movieId, bi.b_i + by_year.b_y + bg.b_g AS score
    FROM cat
    JOIN bi ON bi.movieId = cat.movieId
    JOIN by_year ON by_year.year IS NOT DISTINCT FROM cat.year
    JOIN bg ON bg.genres IS NOT DISTINCT FROM cat.genres
    WHERE bi.b_i IS NOT NULL AND by_year.b_y IS NOT NULL AND bg.b_g IS NOT NULL
),
pairs AS (
    SELECT bu.userId, bu.b_u, cand.movieId, cand.score
    FROM bu CROSS JOIN cand
    WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.userId = bu.userId AND tr.movieId = cand.movieId)
),
ranked AS (
    SELECT userId, movieId, (SELECT mu FROM mu) + b_u + score AS prediction,
           row_number() OVER (PARTITION BY userId ORDER BY score DESC, movieId) AS rank
    FROM pairs
)
SELECT userId, CAST(rank AS INTEGER) AS rank, movieId, prediction FROM ranked WHERE rank <= 10
