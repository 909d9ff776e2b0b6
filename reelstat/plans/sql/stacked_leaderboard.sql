-- uses split_features
-- Stacked unregularised models ranked by test RMSE.
, m0_mu AS (SELECT avg(rating) AS m0_mu, count(*) AS n FROM train),
m0_e1 AS (SELECT t.item_id AS k, count(*) AS n, sum(t.rating - m0_mu.m0_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m0_mu GROUP BY t.item_id),
m0_r1 AS (SELECT t.*, t.rating - m0_mu.m0_mu - m0_e1.b AS m0_r1 FROM train t CROSS JOIN m0_mu JOIN m0_e1 ON t.item_id IS NOT DISTINCT FROM m0_e1.k),
m0_e2 AS (SELECT ratings_per_year AS k, count(*) AS n, sum(m0_r1) / (count(*) + 0) AS b FROM m0_r1 GROUP BY ratings_per_year),
m0_scored AS (SELECT x.user_id, x.item_id, x.rating, m0_mu.m0_mu + coalesce(m0_e1.b, 0) + coalesce(m0_e2.b, 0) AS prediction, (m0_e1.n IS NULL OR m0_e2.n IS NULL) AS unseen FROM test x CROSS JOIN m0_mu LEFT JOIN m0_e1 ON x.item_id IS NOT DISTINCT FROM m0_e1.k LEFT JOIN m0_e2 ON x.ratings_per_year IS NOT DISTINCT FROM m0_e2.k),
m1_mu AS (SELECT avg(rating) AS m1_mu, count(*) AS n FROM train),
m1_e1 AS (SELECT t.item_id AS k, count(*) AS n, sum(t.rating - m1_mu.m1_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m1_mu GROUP BY t.item_id),
m1_r1 AS (SELECT t.*, t.rating - m1_mu.m1_mu - m1_e1.b AS m1_r1 FROM train t CROSS JOIN m1_mu JOIN m1_e1 ON t.item_id IS NOT DISTINCT FROM m1_e1.k),
m1_e2 AS (SELECT user_id AS k, count(*) AS n, sum(m1_r1) / (count(*) + 0) AS b FROM m1_r1 GROUP BY user_id),
m1_scored AS (SELECT x.user_id, x.item_id, x.rating, m1_mu.m1_mu + coalesce(m1_e1.b, 0) + coalesce(m1_e2.b, 0) AS prediction, (m1_e1.n IS NULL OR m1_e2.n IS NULL) AS unseen FROM test x CROSS JOIN m1_mu LEFT JOIN m1_e1 ON x.item_id IS NOT DISTINCT FROM m1_e1.k LEFT JOIN m1_e2 ON x.user_id IS NOT DISTINCT FROM m1_e2.k),
m2_mu AS (SELECT avg(rating) AS m2_mu, count(*) AS n FROM train),
m2_e1 AS (SELECT t.item_id AS k, count(*) AS n, sum(t.rating - m2_mu.m2_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m2_mu GROUP BY t.item_id),
m2_r1 AS (SELECT t.*, t.rating - m2_mu.m2_mu - m2_e1.b AS m2_r1 FROM train t CROSS JOIN m2_mu JOIN m2_e1 ON t.item_id IS NOT DISTINCT FROM m2_e1.k),
m2_e2 AS (SELECT user_id AS k, count(*) AS n, sum(m2_r1) / (count(*) + 0) AS b FROM m2_r1 GROUP BY user_id),
m2_r2 AS (SELECT m2_r1.*, m2_r1.m2_r1 - m2_e2.b AS m2_r2 FROM m2_r1 JOIN m2_e2 ON m2_r1.user_id IS NOT DISTINCT FROM m2_e2.k),
m2_e3 AS (SELECT genres AS k, count(*) AS n, sum(m2_r2) / (count(*) + 0) AS b FROM m2_r2 GROUP BY genres),
m2_scored AS (SELECT x.user_id, x.item_id, x.rating, m2_mu.m2_mu + coalesce(m2_e1.b, 0) + coalesce(m2_e2.b, 0) + coalesce(m2_e3.b, 0) AS prediction, (m2_e1.n IS NULL OR m2_e2.n IS NULL OR m2_e3.n IS NULL) AS unseen FROM test x CROSS JOIN m2_mu LEFT JOIN m2_e1 ON x.item_id IS NOT DISTINCT FROM m2_e1.k LEFT JOIN m2_e2 ON x.user_id IS NOT DISTINCT FROM m2_e2.k LEFT JOIN m2_e3 ON x.genres IS NOT DISTINCT FROM m2_e3.k),
m3_mu AS (SELECT avg(rating) AS m3_mu, count(*) AS n FROM train),
m3_e1 AS (SELECT t.item_id AS k, count(*) AS n, sum(t.rating - m3_mu.m3_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m3_mu GROUP BY t.item_id),
m3_r1 AS (SELECT t.*, t.rating - m3_mu.m3_mu - m3_e1.b AS m3_r1 FROM train t CROSS JOIN m3_mu JOIN m3_e1 ON t.item_id IS NOT DISTINCT FROM m3_e1.k),
m3_e2 AS (SELECT user_id AS k, count(*) AS n, sum(m3_r1) / (count(*) + 0) AS b FROM m3_r1 GROUP BY user_id),
m3_r2 AS (SELECT m3_r1.*, m3_r1.m3_r1 - m3_e2.b AS m3_r2 FROM m3_r1 JOIN m3_e2 ON m3_r1.user_id IS NOT DISTINCT FROM m3_e2.k),
m3_e3 AS (SELECT genres AS k, count(*) AS n, sum(m3_r2) / (count(*) + 0) AS b FROM m3_r2 GROUP BY genres),
m3_r3 AS (SELECT m3_r2.*, m3_r2.m3_r2 - m3_e3.b AS m3_r3 FROM m3_r2 JOIN m3_e3 ON m3_r2.genres IS NOT DISTINCT FROM m3_e3.k),
m3_e4 AS (SELECT rating_week AS k, count(*) AS n, sum(m3_r3) / (count(*) + 0) AS b FROM m3_r3 GROUP BY rating_week),
m3_scored AS (SELECT x.user_id, x.item_id, x.rating, m3_mu.m3_mu + coalesce(m3_e1.b, 0) + coalesce(m3_e2.b, 0) + coalesce(m3_e3.b, 0) + coalesce(m3_e4.b, 0) AS prediction, (m3_e1.n IS NULL OR m3_e2.n IS NULL OR m3_e3.n IS NULL OR m3_e4.n IS NULL) AS unseen FROM test x CROSS JOIN m3_mu LEFT JOIN m3_e1 ON x.item_id IS NOT DISTINCT FROM m3_e1.k LEFT JOIN m3_e2 ON x.user_id IS NOT DISTINCT FROM m3_e2.k LEFT JOIN m3_e3 ON x.genres IS NOT DISTINCT FROM m3_e3.k LEFT JOIN m3_e4 ON x.rating_week IS NOT DISTINCT FROM m3_e4.k),
board AS (SELECT 'Movie + Rate Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m0_scored
UNION ALL
SELECT 'Movie + User Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m1_scored
UNION ALL
SELECT 'Movie + User + Genres Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m2_scored
UNION ALL
SELECT 'Movie + User + Genres + Rate_date Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m3_scored)
SELECT method, rmse, CAST(row_number() OVER (ORDER BY round(rmse, 6), method) AS INTEGER) AS position FROM board
