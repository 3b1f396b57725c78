SELECT *, 'train' AS split FROM train_snapshot
UNION ALL
SELECT *, CASE WHEN movieId IN (SELECT movieId FROM train_snapshot)
                    AND userId IN (SELECT userId FROM train_snapshot)
               THEN 'validation' ELSE 'train' END
FROM holdout_snapshot
