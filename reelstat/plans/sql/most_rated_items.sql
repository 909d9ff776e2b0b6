-- uses split_features
-- Items with at least the tenth largest rating count, ties kept.
, s AS (SELECT item_id, max(title) AS title, count(*) AS n, avg(rating) AS mean_rating FROM dev GROUP BY item_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS position FROM s),
cut AS (SELECT n FROM s ORDER BY n DESC LIMIT 1 OFFSET 9)
SELECT item_id, title, n, mean_rating, position FROM r
WHERE n >= coalesce((SELECT n FROM cut), (SELECT min(n) FROM s))
