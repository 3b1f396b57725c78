WITH @rating_line_fields@,
records AS (
    SELECT userId, movieId, rating, timestamp FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    UNION ALL
    SELECT userId, movieId, rating, timestamp FROM parsed_lines WHERE valid
)
SELECT userId, movieId, rating, timestamp FROM records
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) = 1
