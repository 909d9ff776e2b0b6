-- uses split_features
-- Users with at most the tenth smallest rating count, ties kept.
, s AS (SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM dev GROUP BY user_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n ASC) AS INTEGER) AS position FROM s),
cut AS (SELECT n FROM s ORDER BY n ASC LIMIT 1 OFFSET 9)
SELECT user_id, n, mean_rating, position FROM r
WHERE n <= coalesce((SELECT n FROM cut), (SELECT max(n) FROM s))
