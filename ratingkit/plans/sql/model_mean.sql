WITH @model_rows@
SELECT mu.mu AS mu,
       CASE WHEN count(va.rating) = count(*) THEN sqrt(avg(power(va.rating - mu.mu, 2))) END AS rmse,
       count(*) AS n
FROM va CROSS JOIN mu
GROUP BY mu.mu
