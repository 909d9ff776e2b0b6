-- uses split_features
-- Accepted delivery lines predicted by the regularised four-effect model of the train rows.
, mu AS (SELECT avg(rating) AS mu FROM train),
e1 AS (SELECT t.item_id AS k, sum(t.rating - mu.mu) / (count(*) + 4) AS b FROM train t CROSS JOIN mu GROUP BY t.item_id),
r1 AS (SELECT t.*, t.rating - mu.mu - e1.b AS r1 FROM train t CROSS JOIN mu JOIN e1 ON t.item_id = e1.k),
e2 AS (SELECT user_id AS k, sum(r1) / (count(*) + 5.25) AS b FROM r1 GROUP BY user_id),
r2 AS (SELECT r1.*, r1.r1 - e2.b AS r2 FROM r1 JOIN e2 ON r1.user_id = e2.k),
e3 AS (SELECT genres AS k, avg(r2) AS b FROM r2 GROUP BY genres),
r3 AS (SELECT r2.*, r2.r2 - e3.b AS r3 FROM r2 JOIN e3 ON r2.genres IS NOT DISTINCT FROM e3.k),
e4 AS (SELECT rating_week AS k, avg(r3) AS b FROM r3 GROUP BY rating_week),
l AS (SELECT DISTINCT file_name, line_no, line FROM rating_lines),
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
cl AS (SELECT DISTINCT file_name, line_no, line FROM movie_lines),
cb AS (SELECT *, regexp_replace(line, '\s+$', '') AS body FROM cl),
s AS (SELECT *, strpos(body, '::') AS p1 FROM cb),
t AS (SELECT *, CASE WHEN p1 > 0 THEN substr(body, p1 + 2) END AS rest FROM s),
u AS (SELECT *, strpos(rest, '::') AS p2 FROM t),
cparsed AS (SELECT file_name, line_no, line, body,
                  trim(CASE WHEN p1 > 0 THEN left(body, p1 - 1) ELSE body END) AS id_s,
                  CASE WHEN p2 > 0 THEN left(rest, p2 - 1) ELSE coalesce(rest, '') END AS title,
                  CASE WHEN p2 > 0 THEN substr(rest, p2 + 2) ELSE '' END AS genres, p1
           FROM u),
caccepted AS (SELECT file_name, line_no, CAST(id_s AS BIGINT) AS item_id, title, genres FROM cparsed
             WHERE body <> '' AND NOT starts_with(ltrim(body), '#') AND p1 > 0
               AND regexp_full_match(id_s, '[+-]?[0-9]+') AND TRY_CAST(id_s AS BIGINT) IS NOT NULL AND title <> '')
, latest AS (SELECT item_id, arg_max(title, (file_name, line_no)) AS title, arg_max(genres, (file_name, line_no)) AS genres
            FROM caccepted GROUP BY item_id),
merged AS (SELECT item_id, genres FROM latest
           UNION ALL SELECT item_id, genres FROM movies WHERE item_id NOT IN (SELECT item_id FROM latest)),
keyed AS (SELECT a.*, m.genres, make_timestamp(((ts + 43200) - (((ts + 43200) % 604800) + 604800) % 604800 + 259200) * 1000000) AS rating_week FROM accepted a LEFT JOIN merged m ON a.item_id = m.item_id)
SELECT file_name, line_no, user_id, item_id, rating,
       mu.mu + coalesce(e1.b, 0) + coalesce(e2.b, 0) + coalesce(e3.b, 0) + coalesce(e4.b, 0) AS prediction,
       e2.b IS NULL AS new_user, e1.b IS NULL AS new_item
FROM keyed CROSS JOIN mu LEFT JOIN e1 ON item_id = e1.k LEFT JOIN e2 ON user_id = e2.k
LEFT JOIN e3 ON genres IS NOT DISTINCT FROM e3.k LEFT JOIN e4 ON rating_week = e4.k
