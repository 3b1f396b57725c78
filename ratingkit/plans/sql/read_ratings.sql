WITH t AS (
    SELECT source, line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s FROM rating_lines
),
f AS (
    SELECT source, line_no,
           [regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') FOR x IN string_split(s, '::')] AS f
    FROM t WHERE s <> ''
)
SELECT source, line_no,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS userId,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movieId,
       CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS timestamp
FROM f
