-- uses split_features
-- Development rows with the feature columns.
SELECT * FROM dev
