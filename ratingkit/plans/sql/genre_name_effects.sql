WITH @model_rows@,
grid AS (SELECT 0.0::DOUBLE AS lam),
@bias_fit@,
named AS (
    SELECT unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genre,
           rating - (SELECT mu FROM mu) - b_i - b_u - b_y AS residual
    FROM t3
)
SELECT genre, count(*) AS n, avg(residual) AS b_g FROM named GROUP BY genre
