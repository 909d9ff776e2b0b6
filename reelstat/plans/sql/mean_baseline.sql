-- uses split_features
-- Test RMSE of the global-mean predictor.
, mu AS (SELECT avg(rating) AS mu FROM train)
SELECT 'Just the average' AS method, sqrt(avg(power(x.rating - mu.mu, 2))) AS rmse, count(*) AS n_rows, CAST(0 AS BIGINT) AS n_unseen FROM test x CROSS JOIN mu
