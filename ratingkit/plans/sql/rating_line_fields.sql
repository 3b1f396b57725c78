-- Shared block: strict parse of rating_lines as CTE parsed_lines with a valid flag.
split_lines AS (
    SELECT source, line_no, line,
           string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '::') AS f
    FROM rating_lines
),
typed_lines AS (
    SELECT source, line_no, line, len(f) AS nf,
           CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS userId,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movieId,
           CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS timestamp
    FROM split_lines
),
parsed_lines AS (
    SELECT *, coalesce(nf = 4 AND userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
                       AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS valid
    FROM typed_lines
)
