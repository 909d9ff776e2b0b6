-- uses split_features
-- Number and mean of the user's and of the item's ratings before each rating.
SELECT user_id, item_id, rating, ts, count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean,
       count(*) OVER i AS item_n, avg(rating) OVER i AS item_mean
FROM facts
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       i AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
