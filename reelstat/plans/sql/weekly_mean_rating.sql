-- uses split_features
-- Rating count and mean per rating week.
SELECT rating_week, count(*) AS n, avg(rating) AS mean_rating FROM dev GROUP BY rating_week
