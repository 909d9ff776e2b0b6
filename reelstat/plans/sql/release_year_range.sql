-- uses split_features
-- Earliest and latest release year among development rows.
SELECT min(release_year) AS min_year, max(release_year) AS max_year FROM dev
