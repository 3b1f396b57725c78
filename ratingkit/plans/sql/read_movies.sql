WITH a AS (SELECT source, line_no, line, strpos(line, '::') AS p1 FROM movie_lines),
b AS (
    SELECT *, CASE WHEN p1 > 0 THEN substr(line, 1, p1 - 1) ELSE line END AS f1,
              CASE WHEN p1 > 0 THEN substr(line, p1 + 2) END AS r1
    FROM a
),
c AS (SELECT *, strpos(r1, '::') AS p2 FROM b),
d AS (
    SELECT *, CASE WHEN r1 IS NULL THEN '' WHEN p2 > 0 THEN substr(r1, 1, p2 - 1) ELSE r1 END AS f2,
              CASE WHEN r1 IS NOT NULL AND p2 > 0 THEN substr(r1, p2 + 2) ELSE '' END AS f3,
              regexp_replace(f1, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS id_text
    FROM c
)
SELECT source, line_no,
       CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS movieId,
       f2 AS title, f3 AS genres
FROM d
