-- uses split_features
-- Rating count and mean per item.
SELECT item_id, max(title) AS title, count(*) AS n, avg(rating) AS mean_rating FROM dev GROUP BY item_id
