-- uses split_features
-- Items from 1992 on with the most ratings per year, ties kept.
, s AS (SELECT item_id, count(*) AS n, 2018 - avg(release_year) AS years, max(title) AS title,
               avg(rating) AS mean_rating FROM dev WHERE release_year >= 1992 GROUP BY item_id),
t AS (SELECT *, CAST(n AS DOUBLE) / NULLIF(years, 0) AS ratings_per_year FROM s),
k AS (SELECT * FROM t WHERE ratings_per_year IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY ratings_per_year DESC) AS INTEGER) AS position FROM k),
cut AS (SELECT ratings_per_year FROM k ORDER BY ratings_per_year DESC LIMIT 1 OFFSET 24)
SELECT item_id, n, years, title, mean_rating, ratings_per_year, position FROM r
WHERE ratings_per_year >= coalesce((SELECT ratings_per_year FROM cut), (SELECT min(ratings_per_year) FROM k))
