-- Per delivery day, the error of the regularised four-effect model fitted on the table as it stood before.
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
lines AS (SELECT *, CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day FROM accepted),
days AS (SELECT DISTINCT day FROM lines),
candidates AS (
  SELECT d.day, user_id, item_id, rating, ts, 0 AS source, '' AS file_name, 0 AS line_no FROM days d, ratings WHERE rating IS NOT NULL
  UNION ALL SELECT d.day, user_id, item_id, rating, ts, 1, file_name, line_no FROM days d, lines l WHERE l.day < d.day),
stood AS (SELECT day, user_id, item_id, arg_max(rating, (ts, source, file_name, line_no)) AS rating, max(ts) AS ts
          FROM candidates GROUP BY ALL),
keyed AS (SELECT s.*, m.genres, make_timestamp(((ts + 43200) - (((ts + 43200) % 604800) + 604800) % 604800 + 259200) * 1000000) AS week FROM stood s LEFT JOIN movies m ON s.item_id = m.item_id),
mu AS (SELECT day, avg(rating) AS mu, count(*) AS n_train FROM keyed GROUP BY day),
r0 AS (SELECT k.*, rating - mu AS r FROM keyed k JOIN mu USING (day)),
e1 AS (SELECT day, item_id, sum(r) / (count(*) + 4) AS b1 FROM r0 GROUP BY ALL),
r1 AS (SELECT r0.* REPLACE (r - b1 AS r) FROM r0 JOIN e1 USING (day, item_id)),
e2 AS (SELECT day, user_id, sum(r) / (count(*) + 5.25) AS b2 FROM r1 GROUP BY ALL),
r2 AS (SELECT r1.* REPLACE (r - b2 AS r) FROM r1 JOIN e2 USING (day, user_id)),
e3 AS (SELECT day, genres, avg(r) AS b3 FROM r2 GROUP BY ALL),
r3 AS (SELECT r2.* REPLACE (r - b3 AS r) FROM r2 JOIN e3 ON r2.day = e3.day AND r2.genres IS NOT DISTINCT FROM e3.genres),
e4 AS (SELECT day, week, avg(r) AS b4 FROM r3 GROUP BY ALL),
tested AS (SELECT l.*, m.genres, make_timestamp(((ts + 43200) - (((ts + 43200) % 604800) + 604800) % 604800 + 259200) * 1000000) AS week FROM lines l LEFT JOIN movies m ON l.item_id = m.item_id)
SELECT t.day AS delivery_day, any_value(n_train) AS n_train, count(*) AS n_rows,
       count(*) FILTER (b1 IS NULL OR b2 IS NULL) AS n_cold,
       sqrt(avg((rating - mu - coalesce(b1, 0) - coalesce(b2, 0) - coalesce(b3, 0) - coalesce(b4, 0)) ** 2)) AS rmse,
       sqrt(avg((rating - mu) ** 2)) AS baseline_rmse
FROM tested t JOIN mu ON t.day = mu.day LEFT JOIN e1 ON t.day = e1.day AND t.item_id = e1.item_id
LEFT JOIN e2 ON t.day = e2.day AND t.user_id = e2.user_id
LEFT JOIN e3 ON t.day = e3.day AND t.genres IS NOT DISTINCT FROM e3.genres LEFT JOIN e4 ON t.day = e4.day AND t.week = e4.week
GROUP BY t.day
