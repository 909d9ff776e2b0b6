-- uses split_features
-- Test RMSE over the item-penalty grid, user penalty zero.
, ic_grid AS (SELECT unnest([3.5, 3.75, 4.0, 4.25, 4.5, 4.75, 5.0]) AS g),
ic_mu AS (SELECT avg(rating) AS mu FROM train),
ic_e1 AS (SELECT gr.g, t.item_id AS k, count(*) AS n, sum(t.rating - mu.mu) / (count(*) + g) AS b FROM train t CROSS JOIN ic_mu mu CROSS JOIN ic_grid gr GROUP BY gr.g, t.item_id),
ic_r1 AS (SELECT t.*, e.g, t.rating - mu.mu - e.b AS r1 FROM train t CROSS JOIN ic_mu mu JOIN ic_e1 e ON t.item_id IS NOT DISTINCT FROM e.k),
ic_e2 AS (SELECT g, user_id AS k, count(*) AS n, sum(r1) / (count(*) + 0) AS b FROM ic_r1 GROUP BY g, user_id),
ic_r2 AS (SELECT r.*, r.r1 - e.b AS r2 FROM ic_r1 r JOIN ic_e2 e ON r.g = e.g AND r.user_id IS NOT DISTINCT FROM e.k),
ic_e3 AS (SELECT g, genres AS k, count(*) AS n, sum(r2) / (count(*) + 0) AS b FROM ic_r2 GROUP BY g, genres),
ic_r3 AS (SELECT r.*, r.r2 - e.b AS r3 FROM ic_r2 r JOIN ic_e3 e ON r.g = e.g AND r.genres IS NOT DISTINCT FROM e.k),
ic_e4 AS (SELECT g, rating_week AS k, count(*) AS n, sum(r3) / (count(*) + 0) AS b FROM ic_r3 GROUP BY g, rating_week),
ic_curve AS (SELECT gr.g AS penalty, sqrt(avg(power(x.rating - (mu.mu + coalesce(e1.b, 0) + coalesce(e2.b, 0) + coalesce(e3.b, 0) + coalesce(e4.b, 0)), 2))) AS rmse FROM test x CROSS JOIN ic_mu mu CROSS JOIN ic_grid gr LEFT JOIN ic_e1 e1 ON e1.g = gr.g AND x.item_id IS NOT DISTINCT FROM e1.k LEFT JOIN ic_e2 e2 ON e2.g = gr.g AND x.user_id IS NOT DISTINCT FROM e2.k LEFT JOIN ic_e3 e3 ON e3.g = gr.g AND x.genres IS NOT DISTINCT FROM e3.k LEFT JOIN ic_e4 e4 ON e4.g = gr.g AND x.rating_week IS NOT DISTINCT FROM e4.k GROUP BY gr.g)
SELECT CAST(penalty AS DOUBLE) AS penalty, rmse FROM ic_curve
