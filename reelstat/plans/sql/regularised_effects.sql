-- uses split_features
-- Mean and effect tables of the regularised four-effect model.
, mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),
e1 AS (SELECT t.item_id AS k, count(*) AS n, sum(t.rating - mu.mu) / (count(*) + 4) AS b FROM train t CROSS JOIN mu GROUP BY t.item_id),
r1 AS (SELECT t.*, t.rating - mu.mu - e1.b AS r1 FROM train t CROSS JOIN mu JOIN e1 ON t.item_id IS NOT DISTINCT FROM e1.k),
e2 AS (SELECT user_id AS k, count(*) AS n, sum(r1) / (count(*) + 5.25) AS b FROM r1 GROUP BY user_id),
r2 AS (SELECT r1.*, r1.r1 - e2.b AS r2 FROM r1 JOIN e2 ON r1.user_id IS NOT DISTINCT FROM e2.k),
e3 AS (SELECT genres AS k, count(*) AS n, sum(r2) / (count(*) + 0) AS b FROM r2 GROUP BY genres),
r3 AS (SELECT r2.*, r2.r2 - e3.b AS r3 FROM r2 JOIN e3 ON r2.genres IS NOT DISTINCT FROM e3.k),
e4 AS (SELECT rating_week AS k, count(*) AS n, sum(r3) / (count(*) + 0) AS b FROM r3 GROUP BY rating_week)
SELECT 'mean' AS stage, CAST(NULL AS VARCHAR) AS key, n, mu AS effect FROM mu
UNION ALL
SELECT 'item', CAST(k AS VARCHAR), n, b FROM e1
UNION ALL
SELECT 'user', CAST(k AS VARCHAR), n, b FROM e2
UNION ALL
SELECT 'genres', CAST(k AS VARCHAR), n, b FROM e3
UNION ALL
SELECT 'week', strftime(k, '%Y-%m-%d'), n, b FROM e4
