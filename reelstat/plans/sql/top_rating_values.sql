-- uses split_features
-- The five most frequent rating values, ties kept.
, s AS (SELECT rating, count(*) AS n FROM dev GROUP BY rating),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS position FROM s),
cut AS (SELECT n FROM s ORDER BY n DESC LIMIT 1 OFFSET 4)
SELECT rating, n, position FROM r WHERE n >= coalesce((SELECT n FROM cut), (SELECT min(n) FROM s))
