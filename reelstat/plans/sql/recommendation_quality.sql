-- uses split_features
-- Precision, recall, discounted gain and coverage of two lists of ten per user, by scoring all pairs.
, mu AS (SELECT avg(rating) AS mu FROM train),
e1 AS (SELECT item_id, count(*) AS n, sum(rating - mu) / (count(*) + 4) AS b1 FROM train, mu GROUP BY item_id),
e2 AS (SELECT user_id, sum(rating - mu - b1) / (count(*) + 5.25) AS b2 FROM train JOIN e1 USING (item_id), mu GROUP BY user_id),
e3 AS (SELECT genres, avg(rating - mu - b1 - b2) AS b3
       FROM train JOIN e1 USING (item_id) JOIN e2 USING (user_id), mu GROUP BY genres),
liked AS (SELECT user_id, item_id FROM test WHERE rating >= 4),
users AS (SELECT user_id, count(*) AS relevant FROM liked GROUP BY user_id),
scored AS (SELECT m.item_id, coalesce(b1, 0) + coalesce(b3, 0) AS effects, coalesce(n, 0) AS popularity
           FROM movies m LEFT JOIN e1 ON m.item_id = e1.item_id LEFT JOIN e3 ON m.genres IS NOT DISTINCT FROM e3.genres),
free AS (SELECT user_id, item_id, effects, popularity FROM users, scored s
         WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = users.user_id AND t.item_id = s.item_id)),
lists AS (
  SELECT 'effects' AS method, user_id, item_id,
         row_number() OVER (PARTITION BY user_id ORDER BY round(effects, 9) DESC, item_id) AS position FROM free QUALIFY position <= 10
  UNION ALL
  SELECT 'popularity', user_id, item_id,
         row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, item_id) AS position FROM free QUALIFY position <= 10),
hits AS (SELECT method, user_id, count(*) AS hits, sum(1 / log2(position + 1)) AS gain
         FROM lists JOIN liked USING (user_id, item_id) GROUP BY ALL),
best AS (SELECT n, sum(1 / log2(i + 1)) AS gain FROM range(1, 11) a(n), range(1, 11) b(i) WHERE i <= n GROUP BY n),
shown AS (SELECT method, count(DISTINCT item_id) / (SELECT count(*) FROM movies) AS coverage FROM lists GROUP BY method)
SELECT method, count(*) AS n_users, avg(coalesce(hits, 0) / 10) AS precision, avg(coalesce(hits, 0) / relevant) AS recall,
       avg(coalesce(hits.gain, 0) / best.gain) AS ndcg, any_value(coverage) AS coverage
FROM shown CROSS JOIN users LEFT JOIN hits USING (method, user_id) JOIN best ON best.n = least(relevant, 10)
GROUP BY method
