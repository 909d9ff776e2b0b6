-- uses split_features
-- Distinct users and items among development rows.
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM dev
