-- uses split_features
-- Test RMSE of an additive-effects model.
, mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),
e1 AS (SELECT t.item_id AS k, count(*) AS n, sum(t.rating - mu.mu) / (count(*) + 0) AS b FROM train t CROSS JOIN mu GROUP BY t.item_id),
r1 AS (SELECT t.*, t.rating - mu.mu - e1.b AS r1 FROM train t CROSS JOIN mu JOIN e1 ON t.item_id IS NOT DISTINCT FROM e1.k),
e2 AS (SELECT ratings_per_year AS k, count(*) AS n, sum(r1) / (count(*) + 0) AS b FROM r1 GROUP BY ratings_per_year),
scored AS (SELECT x.user_id, x.item_id, x.rating, mu.mu + coalesce(e1.b, 0) + coalesce(e2.b, 0) AS prediction, (e1.n IS NULL OR e2.n IS NULL) AS unseen FROM test x CROSS JOIN mu LEFT JOIN e1 ON x.item_id IS NOT DISTINCT FROM e1.k LEFT JOIN e2 ON x.ratings_per_year IS NOT DISTINCT FROM e2.k)
SELECT 'Movie + Rate Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse, count(*) AS n_rows, count(*) FILTER (WHERE unseen) AS n_unseen FROM scored
