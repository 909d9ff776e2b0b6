-- uses split_features
-- First six feature rows in (user, item) order.
SELECT * FROM dev ORDER BY user_id, item_id LIMIT 6
