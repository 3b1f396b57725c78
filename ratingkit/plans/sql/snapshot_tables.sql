SELECT *, 'train' AS split FROM train_snapshot
UNION ALL SELECT *, 'holdout' AS split FROM holdout_snapshot
