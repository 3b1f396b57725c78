SELECT userId, avg(rating) AS user_mean FROM train_snapshot GROUP BY userId
