WITH named AS (
    SELECT DISTINCT rid, g, rating
    FROM (SELECT row_number() OVER () AS rid, rating, unnest(string_split(genres, '|')) AS g
          FROM train_snapshot WHERE genres IS NOT NULL)
    WHERE g <> ''
)
SELECT g AS genre, count(*) AS n, avg(rating) AS avg_rating FROM named GROUP BY g
