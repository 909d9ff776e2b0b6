-- Pairs rated at more than one time, with first and last time and score.
WITH v AS (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings)
SELECT user_id, item_id, count(DISTINCT ts) AS n_versions, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min({'r': rating}, ts).r AS first_rating, arg_max({'r': rating}, ts).r AS last_rating
FROM v GROUP BY user_id, item_id HAVING count(DISTINCT ts) > 1
