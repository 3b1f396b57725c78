WITH counts AS (
    SELECT 'ratings' AS table_name, count(*) AS n_rows FROM ratings
    UNION ALL SELECT 'movies', count(*) FROM movies
    UNION ALL SELECT 'train_snapshot', count(*) FROM train_snapshot
    UNION ALL SELECT 'holdout_snapshot', count(*) FROM holdout_snapshot
),
cols AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('ratings', 'movies', 'train_snapshot', 'holdout_snapshot')
)
SELECT c.table_name, c.column_name, c.position, c.data_type, k.n_rows,
       CAST(count(*) OVER (PARTITION BY c.table_name) AS INTEGER) AS n_columns
FROM cols c JOIN counts k USING (table_name)
