-- uses split_features
-- Test RMSE of an additive-effects model.
, mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),
e1 AS (SELECT t.genres AS k, count(*) AS n, sum(t.rating - mu.mu) / (count(*) + 0) AS b FROM train t CROSS JOIN mu GROUP BY t.genres),
scored AS (SELECT x.user_id, x.item_id, x.rating, mu.mu + coalesce(e1.b, 0) AS prediction, (e1.n IS NULL) AS unseen FROM test x CROSS JOIN mu LEFT JOIN e1 ON x.genres IS NOT DISTINCT FROM e1.k)
SELECT 'Just Genre Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse, count(*) AS n_rows, count(*) FILTER (WHERE unseen) AS n_unseen FROM scored
