-- uses split_features
-- Items with clean ratings but no catalogue entry.
SELECT c.item_id, count(*) AS n, count(DISTINCT c.user_id) AS n_users, min(c.ts) AS first_ts, max(c.ts) AS last_ts
FROM clean c WHERE c.item_id NOT IN (SELECT item_id FROM movies WHERE item_id IS NOT NULL)
GROUP BY c.item_id
