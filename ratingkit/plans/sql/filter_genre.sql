SELECT * FROM train_snapshot WHERE regexp_matches(genres, 'Drama')
