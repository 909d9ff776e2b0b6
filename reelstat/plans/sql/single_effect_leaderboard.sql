-- uses split_features
-- Mean baseline and single-effect models ranked by test RMSE.
, m0_mu AS (SELECT avg(rating) AS m0_mu, count(*) AS n FROM train),
m0_e1 AS (SELECT t.item_id AS k, count(*) AS n, sum(t.rating - m0_mu.m0_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m0_mu GROUP BY t.item_id),
m0_scored AS (SELECT x.user_id, x.item_id, x.rating, m0_mu.m0_mu + coalesce(m0_e1.b, 0) AS prediction, (m0_e1.n IS NULL) AS unseen FROM test x CROSS JOIN m0_mu LEFT JOIN m0_e1 ON x.item_id IS NOT DISTINCT FROM m0_e1.k),
m1_mu AS (SELECT avg(rating) AS m1_mu, count(*) AS n FROM train),
m1_e1 AS (SELECT t.user_id AS k, count(*) AS n, sum(t.rating - m1_mu.m1_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m1_mu GROUP BY t.user_id),
m1_scored AS (SELECT x.user_id, x.item_id, x.rating, m1_mu.m1_mu + coalesce(m1_e1.b, 0) AS prediction, (m1_e1.n IS NULL) AS unseen FROM test x CROSS JOIN m1_mu LEFT JOIN m1_e1 ON x.user_id IS NOT DISTINCT FROM m1_e1.k),
m2_mu AS (SELECT avg(rating) AS m2_mu, count(*) AS n FROM train),
m2_e1 AS (SELECT t.release_year AS k, count(*) AS n, sum(t.rating - m2_mu.m2_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m2_mu GROUP BY t.release_year),
m2_scored AS (SELECT x.user_id, x.item_id, x.rating, m2_mu.m2_mu + coalesce(m2_e1.b, 0) AS prediction, (m2_e1.n IS NULL) AS unseen FROM test x CROSS JOIN m2_mu LEFT JOIN m2_e1 ON x.release_year IS NOT DISTINCT FROM m2_e1.k),
m3_mu AS (SELECT avg(rating) AS m3_mu, count(*) AS n FROM train),
m3_e1 AS (SELECT t.rating_week AS k, count(*) AS n, sum(t.rating - m3_mu.m3_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m3_mu GROUP BY t.rating_week),
m3_scored AS (SELECT x.user_id, x.item_id, x.rating, m3_mu.m3_mu + coalesce(m3_e1.b, 0) AS prediction, (m3_e1.n IS NULL) AS unseen FROM test x CROSS JOIN m3_mu LEFT JOIN m3_e1 ON x.rating_week IS NOT DISTINCT FROM m3_e1.k),
m4_mu AS (SELECT avg(rating) AS m4_mu, count(*) AS n FROM train),
m4_e1 AS (SELECT t.item_age AS k, count(*) AS n, sum(t.rating - m4_mu.m4_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m4_mu GROUP BY t.item_age),
m4_scored AS (SELECT x.user_id, x.item_id, x.rating, m4_mu.m4_mu + coalesce(m4_e1.b, 0) AS prediction, (m4_e1.n IS NULL) AS unseen FROM test x CROSS JOIN m4_mu LEFT JOIN m4_e1 ON x.item_age IS NOT DISTINCT FROM m4_e1.k),
m5_mu AS (SELECT avg(rating) AS m5_mu, count(*) AS n FROM train),
m5_e1 AS (SELECT t.ratings_per_year AS k, count(*) AS n, sum(t.rating - m5_mu.m5_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m5_mu GROUP BY t.ratings_per_year),
m5_scored AS (SELECT x.user_id, x.item_id, x.rating, m5_mu.m5_mu + coalesce(m5_e1.b, 0) AS prediction, (m5_e1.n IS NULL) AS unseen FROM test x CROSS JOIN m5_mu LEFT JOIN m5_e1 ON x.ratings_per_year IS NOT DISTINCT FROM m5_e1.k),
m6_mu AS (SELECT avg(rating) AS m6_mu, count(*) AS n FROM train),
m6_e1 AS (SELECT t.genres AS k, count(*) AS n, sum(t.rating - m6_mu.m6_mu) / (count(*) + 0) AS b FROM train t CROSS JOIN m6_mu GROUP BY t.genres),
m6_scored AS (SELECT x.user_id, x.item_id, x.rating, m6_mu.m6_mu + coalesce(m6_e1.b, 0) AS prediction, (m6_e1.n IS NULL) AS unseen FROM test x CROSS JOIN m6_mu LEFT JOIN m6_e1 ON x.genres IS NOT DISTINCT FROM m6_e1.k),
mb_mu AS (SELECT avg(rating) AS mu FROM train),
board AS (SELECT 'Just Movie Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m0_scored
UNION ALL
SELECT 'Just User Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m1_scored
UNION ALL
SELECT 'Just Release Year Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m2_scored
UNION ALL
SELECT 'Just Timestamp Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m3_scored
UNION ALL
SELECT 'Just Between Time Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m4_scored
UNION ALL
SELECT 'Just Rate per Year Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m5_scored
UNION ALL
SELECT 'Just Genre Model' AS method, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM m6_scored
UNION ALL
SELECT 'Just the average', sqrt(avg(power(x.rating - mb_mu.mu, 2))) FROM test x CROSS JOIN mb_mu)
SELECT method, rmse, CAST(row_number() OVER (ORDER BY round(rmse, 6), method) AS INTEGER) AS position FROM board
