SELECT DISTINCT g AS genre
FROM (SELECT unnest(string_split(genres, '|')) AS g FROM (SELECT DISTINCT genres FROM train_snapshot WHERE genres IS NOT NULL))
WHERE g <> ''
