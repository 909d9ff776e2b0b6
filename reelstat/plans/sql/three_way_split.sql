-- uses split_features
-- Facts labelled train, test or validation.
SELECT user_id, item_id, rating, ts, title, genres, split FROM features
