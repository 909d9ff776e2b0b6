-- uses split_features
-- The three most rated items per genre combination, ties kept.
, c AS (SELECT genres, item_id, count(*) AS n FROM dev GROUP BY genres, item_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY genres ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT genres, item_id, n, rank FROM r WHERE rank <= 3
