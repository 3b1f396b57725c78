SELECT CASE WHEN count(rating) = count(*) THEN avg(rating) END AS mu, count(*) AS n FROM train_snapshot
