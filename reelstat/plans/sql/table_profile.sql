-- uses split_features
-- Type, rows, nulls, minimum and maximum of each feature column.
SELECT 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE user_id IS NULL) AS n_null, CAST(min(user_id) AS VARCHAR) AS min_value, CAST(max(user_id) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'item_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE item_id IS NULL) AS n_null, CAST(min(item_id) AS VARCHAR) AS min_value, CAST(max(item_id) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'rating' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE rating IS NULL) AS n_null, CAST(min(rating) AS VARCHAR) AS min_value, CAST(max(rating) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'ts' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_null, CAST(min(ts) AS VARCHAR) AS min_value, CAST(max(ts) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'title' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE title IS NULL) AS n_null, CAST(min(title) AS VARCHAR) AS min_value, CAST(max(title) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'genres' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE genres IS NULL) AS n_null, CAST(min(genres) AS VARCHAR) AS min_value, CAST(max(genres) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'release_year' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE release_year IS NULL) AS n_null, CAST(min(release_year) AS VARCHAR) AS min_value, CAST(max(release_year) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'rated_at' AS column_name, 'timestamp' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE rated_at IS NULL) AS n_null, CAST(min(rated_at) AS VARCHAR) AS min_value, CAST(max(rated_at) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'rating_week' AS column_name, 'timestamp' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE rating_week IS NULL) AS n_null, CAST(min(rating_week) AS VARCHAR) AS min_value, CAST(max(rating_week) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'item_age' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE item_age IS NULL) AS n_null, CAST(min(item_age) AS VARCHAR) AS min_value, CAST(max(item_age) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'item_ratings' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE item_ratings IS NULL) AS n_null, CAST(min(item_ratings) AS VARCHAR) AS min_value, CAST(max(item_ratings) AS VARCHAR) AS max_value FROM dev
UNION ALL
SELECT 'ratings_per_year' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE ratings_per_year IS NULL) AS n_null, CAST(min(ratings_per_year) AS VARCHAR) AS min_value, CAST(max(ratings_per_year) AS VARCHAR) AS max_value FROM dev
