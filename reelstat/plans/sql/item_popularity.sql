-- uses split_features
-- Rating count, release year, age and ratings per year per rated item.
, s AS (SELECT item_id, count(*) AS item_ratings, max(release_year) AS release_year,
               avg(release_year) AS mean_year FROM dev GROUP BY item_id)
SELECT item_id, item_ratings, release_year, 2018 - release_year AS item_age,
       CAST(item_ratings AS DOUBLE) / NULLIF(2018 - mean_year, 0) AS ratings_per_year FROM s
