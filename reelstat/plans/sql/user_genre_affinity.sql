-- uses split_features
-- Per user and genre combination: mean train residual after the regularised
-- item and user effects.
, mu AS (SELECT avg(rating) AS mu FROM train),
e1 AS (SELECT t.item_id AS k, sum(t.rating - mu.mu) / (count(*) + 4) AS b FROM train t CROSS JOIN mu GROUP BY t.item_id),
r1 AS (SELECT t.*, t.rating - mu.mu - e1.b AS r1 FROM train t CROSS JOIN mu JOIN e1 ON t.item_id IS NOT DISTINCT FROM e1.k),
e2 AS (SELECT user_id AS k, sum(r1) / (count(*) + 5.25) AS b FROM r1 GROUP BY user_id),
r2 AS (SELECT r1.*, r1.r1 - e2.b AS r2 FROM r1 JOIN e2 ON r1.user_id IS NOT DISTINCT FROM e2.k),
pairs AS (SELECT user_id, genres, count(*) AS n, avg(r2) AS mean_residual FROM r2 GROUP BY user_id, genres)
SELECT user_id, genres, n, mean_residual, n * mean_residual * mean_residual AS gain
FROM pairs
