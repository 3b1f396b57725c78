SELECT DISTINCT genres FROM train_snapshot
