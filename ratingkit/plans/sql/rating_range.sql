SELECT min(CASE WHEN NOT isnan(rating) THEN rating END) AS min_rating,
       max(CASE WHEN NOT isnan(rating) THEN rating END) AS max_rating,
       sum(CASE WHEN rating IS NULL OR isnan(rating) THEN 1 ELSE 0 END)::BIGINT AS n_missing,
       count(*) AS n_rows
FROM ratings
