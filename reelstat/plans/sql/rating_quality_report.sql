-- Counts of dirt in the rating history, one row per check.
WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings)),
p AS (SELECT count(*) AS n FROM (SELECT user_id, item_id FROM ratings GROUP BY user_id, item_id
                                 HAVING count(DISTINCT ts) > 1))
SELECT 'rows' AS "check", count(*) AS n FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM ratings) - (SELECT n FROM d)
UNION ALL SELECT 'rerated_pairs', (SELECT n FROM p)
UNION ALL SELECT 'unknown_item', count(*) FROM ratings r
  WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = r.item_id)
UNION ALL SELECT 'off_scale', count(*) FROM ratings
  WHERE rating IS NOT NULL AND NOT (rating * 2 >= 1 AND rating * 2 <= 10 AND rating * 2 = floor(rating * 2))
