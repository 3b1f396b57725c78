SELECT * FROM train_snapshot UNION ALL SELECT * FROM holdout_snapshot
