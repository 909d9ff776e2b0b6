-- Facts, the two seeded stratified holdouts with coverage repair, and the
-- feature columns, stated in DuckDB SQL. Other reference queries start
-- with this list of common table expressions.
WITH
clean AS (
  SELECT user_id, item_id, arg_max(rating, ts) AS rating, max(ts) AS ts
  FROM ratings
  WHERE rating IS NOT NULL
  GROUP BY user_id, item_id
),
facts AS (
  SELECT c.user_id, c.item_id, c.rating, c.ts, m.title, m.genres
  FROM clean c LEFT JOIN movies m ON c.item_id = m.item_id
),
outer_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS q FROM facts
),
outer_ranked AS (
  SELECT s.*,
         row_number() OVER (PARTITION BY stratum
                            ORDER BY md5('1:outer:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)),
                                     user_id, item_id) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n_s
  FROM (SELECT f.*, len(list_filter(list_slice(b.q, 2, len(b.q) - 1), lambda x: x < f.rating)) AS stratum
        FROM facts f, outer_breaks b) s
),
outer_held AS (
  SELECT user_id, item_id, rating, ts, title, genres,
         rn <= ceil(n_s * CAST('0.1' AS DECIMAL(18, 6))) AS outer_held
  FROM outer_ranked
),
outer_users AS (SELECT DISTINCT user_id FROM outer_held WHERE NOT outer_held),
outer_items AS (SELECT DISTINCT item_id FROM outer_held WHERE NOT outer_held),
outer_done AS (
  SELECT o.*,
         CASE WHEN NOT o.outer_held THEN NULL
              WHEN u.user_id IS NULL AND i.item_id IS NULL THEN 'both'
              WHEN u.user_id IS NULL THEN 'user'
              WHEN i.item_id IS NULL THEN 'item' END AS outer_reason
  FROM outer_held o
  LEFT JOIN outer_users u ON o.user_id = u.user_id
  LEFT JOIN outer_items i ON o.item_id = i.item_id
),
rest AS (SELECT * FROM outer_done WHERE NOT (outer_held AND outer_reason IS NULL)),
inner_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS q FROM rest
),
inner_ranked AS (
  SELECT s.*,
         row_number() OVER (PARTITION BY stratum
                            ORDER BY md5('1:inner:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)),
                                     user_id, item_id) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n_s
  FROM (SELECT r.*, len(list_filter(list_slice(b.q, 2, len(b.q) - 1), lambda x: x < r.rating)) AS stratum
        FROM rest r, inner_breaks b) s
),
inner_held AS (
  SELECT user_id, item_id, rating, ts, title, genres, outer_held, outer_reason,
         rn <= ceil(n_s * CAST('0.5' AS DECIMAL(18, 6))) AS inner_held
  FROM inner_ranked
),
inner_users AS (SELECT DISTINCT user_id FROM inner_held WHERE NOT inner_held),
inner_items AS (SELECT DISTINCT item_id FROM inner_held WHERE NOT inner_held),
inner_done AS (
  SELECT h.*,
         CASE WHEN NOT h.inner_held THEN NULL
              WHEN u.user_id IS NULL AND i.item_id IS NULL THEN 'both'
              WHEN u.user_id IS NULL THEN 'user'
              WHEN i.item_id IS NULL THEN 'item' END AS inner_reason
  FROM inner_held h
  LEFT JOIN inner_users u ON h.user_id = u.user_id
  LEFT JOIN inner_items i ON h.item_id = i.item_id
),
labelled AS (
  SELECT user_id, item_id, rating, ts, title, genres, outer_held, outer_reason,
         inner_held, inner_reason,
         CASE WHEN inner_held AND inner_reason IS NULL THEN 'test' ELSE 'train' END AS split
  FROM inner_done
  UNION ALL
  SELECT user_id, item_id, rating, ts, title, genres, outer_held, outer_reason,
         CAST(NULL AS BOOLEAN), CAST(NULL AS VARCHAR), 'validation'
  FROM outer_done WHERE outer_held AND outer_reason IS NULL
),
feature_rows AS (
  SELECT l.*,
         CAST(NULLIF(regexp_extract(title, '\(+(\d{4})\)+\z', 1), '') AS INTEGER) AS release_year,
         make_timestamp(ts * 1000000) AS rated_at,
         make_timestamp(((ts + 43200) - (((ts + 43200) % 604800) + 604800) % 604800 + 259200) * 1000000)
           AS rating_week
  FROM labelled l
),
popularity AS (
  SELECT item_id, count(*) AS item_ratings, avg(release_year) AS mean_year
  FROM feature_rows WHERE split IN ('train', 'test')
  GROUP BY item_id
),
features AS (
  SELECT r.user_id, r.item_id, r.rating, r.ts, r.title, r.genres, r.release_year, r.rated_at,
         r.rating_week, 2018 - r.release_year AS item_age, p.item_ratings,
         CAST(p.item_ratings AS DOUBLE) / NULLIF(2018 - p.mean_year, 0) AS ratings_per_year,
         r.split, r.outer_held, r.outer_reason, r.inner_held, r.inner_reason
  FROM feature_rows r LEFT JOIN popularity p ON r.item_id = p.item_id
),
dev AS (
  SELECT user_id, item_id, rating, ts, title, genres, release_year, rated_at, rating_week,
         item_age, item_ratings, ratings_per_year
  FROM features WHERE split IN ('train', 'test')
),
train AS (SELECT * FROM features WHERE split = 'train'),
test AS (SELECT * FROM features WHERE split = 'test'),
validation AS (SELECT * FROM features WHERE split = 'validation')
