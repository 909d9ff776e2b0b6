-- uses split_features
-- Test RMSE of the regularised four-effect model.
, mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),
e1 AS (SELECT t.item_id AS k, count(*) AS n, sum(t.rating - mu.mu) / (count(*) + 4) AS b FROM train t CROSS JOIN mu GROUP BY t.item_id),
r1 AS (SELECT t.*, t.rating - mu.mu - e1.b AS r1 FROM train t CROSS JOIN mu JOIN e1 ON t.item_id IS NOT DISTINCT FROM e1.k),
e2 AS (SELECT user_id AS k, count(*) AS n, sum(r1) / (count(*) + 5.25) AS b FROM r1 GROUP BY user_id),
r2 AS (SELECT r1.*, r1.r1 - e2.b AS r2 FROM r1 JOIN e2 ON r1.user_id IS NOT DISTINCT FROM e2.k),
e3 AS (SELECT genres AS k, count(*) AS n, sum(r2) / (count(*) + 0) AS b FROM r2 GROUP BY genres),
r3 AS (SELECT r2.*, r2.r2 - e3.b AS r3 FROM r2 JOIN e3 ON r2.genres IS NOT DISTINCT FROM e3.k),
e4 AS (SELECT rating_week AS k, count(*) AS n, sum(r3) / (count(*) + 0) AS b FROM r3 GROUP BY rating_week),
scored AS (SELECT x.user_id, x.item_id, x.rating, mu.mu + coalesce(e1.b, 0) + coalesce(e2.b, 0) + coalesce(e3.b, 0) + coalesce(e4.b, 0) AS prediction, (e1.n IS NULL OR e2.n IS NULL OR e3.n IS NULL OR e4.n IS NULL) AS unseen FROM test x CROSS JOIN mu LEFT JOIN e1 ON x.item_id IS NOT DISTINCT FROM e1.k LEFT JOIN e2 ON x.user_id IS NOT DISTINCT FROM e2.k LEFT JOIN e3 ON x.genres IS NOT DISTINCT FROM e3.k LEFT JOIN e4 ON x.rating_week IS NOT DISTINCT FROM e4.k)
SELECT 'Regularised Movie + User + Genres + Rate_date Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse, count(*) AS n_rows, count(*) FILTER (WHERE unseen) AS n_unseen FROM scored
