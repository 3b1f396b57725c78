SELECT userId, count(*) AS n FROM train_snapshot GROUP BY userId
