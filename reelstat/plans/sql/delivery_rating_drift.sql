-- Per delivery day: delivered ratings against the history's per-item mean ratings.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM rating_lines),
b AS (SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS body FROM l),
f AS (SELECT *, list_transform(string_split(body, '::'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs FROM b),
p AS (SELECT file_name, line_no, line, body, len(fs) AS nf,
             CASE WHEN regexp_full_match(fs[1], '[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(fs[2], '[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS item_id,
             CASE WHEN regexp_full_match(fs[3], '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fs[3] AS DOUBLE) END AS rating,
             CASE WHEN regexp_full_match(fs[4], '[0-9]+') THEN TRY_CAST(fs[4] AS BIGINT) END AS ts
      FROM f),
parsed AS (SELECT *, (body <> '' AND nf = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
                      AND rating * 2 >= 1 AND rating * 2 <= 10 AND rating * 2 = floor(rating * 2)
                      AND ts IS NOT NULL) AS accepted FROM p),
accepted AS (SELECT file_name, line_no, user_id, item_id, rating, ts FROM parsed WHERE accepted),
delivered AS (SELECT *, epoch(strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')) AS instant
              FROM accepted),
clean AS (
  SELECT user_id, item_id, arg_max(rating, ts) AS rating, max(ts) AS ts
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
),
item_means AS (SELECT item_id, avg(rating) AS item_mean FROM clean GROUP BY item_id),
paired AS (
  SELECT CAST(to_timestamp(d.instant) AS DATE) AS delivery_day, d.rating, m.item_mean
  FROM delivered d LEFT JOIN item_means m ON d.item_id = m.item_id
)
SELECT delivery_day,
       count(*) FILTER (WHERE item_mean IS NOT NULL) AS n,
       count(*) FILTER (WHERE item_mean IS NULL) AS n_new_items,
       avg(rating) FILTER (WHERE item_mean IS NOT NULL) AS mean_rating,
       avg(item_mean) AS expected_rating,
       avg(rating) FILTER (WHERE item_mean IS NOT NULL) - avg(item_mean) AS drift
FROM paired
GROUP BY delivery_day
