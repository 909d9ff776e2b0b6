-- uses split_features
-- The ten unrated movies with the highest predictions for every user, by scoring all pairs.
, mu AS (SELECT avg(rating) AS mu FROM facts),
e1 AS (SELECT t.item_id AS k, sum(t.rating - mu.mu) / (count(*) + 4) AS b FROM facts t CROSS JOIN mu GROUP BY t.item_id),
r1 AS (SELECT t.*, t.rating - mu.mu - e1.b AS r1 FROM facts t CROSS JOIN mu JOIN e1 ON t.item_id = e1.k),
e2 AS (SELECT user_id AS k, sum(r1) / (count(*) + 5.25) AS b FROM r1 GROUP BY user_id),
r2 AS (SELECT r1.*, r1.r1 - e2.b AS r2 FROM r1 JOIN e2 ON r1.user_id = e2.k),
e3 AS (SELECT genres AS k, avg(r2) AS b FROM r2 GROUP BY genres),
scored AS (SELECT m.item_id, m.title, coalesce(e1.b, 0) + coalesce(e3.b, 0) AS score
           FROM movies m LEFT JOIN e1 ON m.item_id = e1.k LEFT JOIN e3 ON m.genres IS NOT DISTINCT FROM e3.k),
pairs AS (SELECT e2.k AS user_id, e2.b AS user_effect, s.* FROM e2 CROSS JOIN scored s
          WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.user_id = e2.k AND f.item_id = s.item_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS position FROM pairs)
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, title, mu.mu + user_effect + score AS prediction
FROM ranked CROSS JOIN mu WHERE position <= 10
