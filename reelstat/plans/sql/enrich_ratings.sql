-- uses split_features
-- Cleaned ratings with item title and genres.
SELECT user_id, item_id, rating, ts, title, genres FROM facts
