-- Shared block: strict parse of movie_lines as CTE parsed_movie_lines with a valid flag.
clean_movie_lines AS (
    SELECT source, line_no, line,
           string_split(regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                                       '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '::') AS f
    FROM movie_lines
),
parsed_movie_lines AS (
    SELECT source, line_no, line,
           CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movieId,
           f[2] AS title, f[3] AS genres,
           coalesce(len(f) = 3 AND (CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NOT NULL
                    AND f[2] <> '', false) AS valid
    FROM clean_movie_lines
),
latest_movie_lines AS (
    SELECT movieId, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY source DESC, line_no DESC) AS rk
        FROM parsed_movie_lines WHERE valid)
    WHERE rk = 1
)
