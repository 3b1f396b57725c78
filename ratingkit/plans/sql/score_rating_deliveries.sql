WITH @rating_line_fields@,
model AS (@final_model_effects@),
delivered AS (
    SELECT l.source, l.line_no, l.userId, l.movieId, l.rating, m.genres,
           CASE WHEN length(title) >= 2
                 AND regexp_full_match(substr(title, greatest(1, length(title) - 4),
                                              length(title) - greatest(1, length(title) - 4)), '[0-9]+')
                THEN TRY_CAST(substr(title, greatest(1, length(title) - 4),
                                     length(title) - greatest(1, length(title) - 4)) AS INTEGER) END AS year
    FROM parsed_lines l LEFT JOIN movies m ON m.movieId = l.movieId
    WHERE l.valid
)
SELECT source, line_no, userId, movieId, rating,
       (SELECT value FROM model WHERE effect = 'mu') + bi.value + bu.value + by_year.value + bg.value AS prediction
FROM delivered d
LEFT JOIN model bi ON bi.effect = 'movie' AND bi.key = CAST(d.movieId AS VARCHAR)
LEFT JOIN model bu ON bu.effect = 'user' AND bu.key = CAST(d.userId AS VARCHAR)
LEFT JOIN model by_year ON by_year.effect = 'year' AND by_year.key IS NOT DISTINCT FROM CAST(d.year AS VARCHAR)
LEFT JOIN model bg ON bg.effect = 'genres' AND bg.key IS NOT DISTINCT FROM d.genres
