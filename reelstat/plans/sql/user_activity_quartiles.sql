-- uses split_features
-- Interpolated quartiles of ratings per user.
, s AS (SELECT user_id, count(*) AS n FROM dev GROUP BY user_id)
SELECT CAST(quantile_cont(n, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(n, 0.75) AS DOUBLE) AS q3 FROM s
