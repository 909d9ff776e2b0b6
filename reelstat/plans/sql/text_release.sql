-- Merged ratings with title and genres of the movies whose text line gives them back.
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
candidates AS (SELECT user_id, item_id, rating, ts, 0 AS source, '' AS file_name, 0 AS line_no FROM ratings WHERE rating IS NOT NULL
               UNION ALL SELECT user_id, item_id, rating, ts, 1, file_name, line_no FROM accepted),
merged AS (SELECT user_id, item_id, arg_max(rating, (ts, source, file_name, line_no)) AS rating, max(ts) AS ts
           FROM candidates GROUP BY ALL),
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
catalogue AS (SELECT item_id, title, genres FROM latest
              UNION ALL SELECT item_id, title, genres FROM movies WHERE item_id NOT IN (SELECT item_id FROM latest)),
written AS (
  SELECT item_id, title, coalesce(genres, '') AS genres, title || '::' || coalesce(genres, '') AS line FROM catalogue),
kept AS (
  SELECT item_id, title, genres FROM written
  WHERE NOT regexp_matches(line, '[\r\n]') AND left(line, strpos(line, '::') - 1) = title
    AND substr(line, strpos(line, '::') + 2) = genres)
SELECT m.user_id, m.item_id, m.rating, m.ts, k.title, k.genres FROM merged m LEFT JOIN kept k ON m.item_id = k.item_id
