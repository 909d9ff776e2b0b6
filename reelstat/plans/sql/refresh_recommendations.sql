-- Items whose place in a user's list of ten changes when all deliveries are merged, by scoring all pairs.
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
clean AS (SELECT user_id, item_id, arg_max(rating, ts) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY ALL),
old_facts AS (SELECT c.*, m.genres FROM clean c LEFT JOIN movies m ON c.item_id = m.item_id),
new_facts AS (SELECT g.*, m.genres FROM merged g LEFT JOIN catalogue m ON g.item_id = m.item_id),
mu_old AS (SELECT avg(rating) AS mu FROM old_facts),
item_old AS (SELECT item_id, sum(rating - mu) / (count(*) + 4) AS b1 FROM old_facts, mu_old GROUP BY item_id),
user_old AS (SELECT user_id, sum(rating - mu - b1) / (count(*) + 5.25) AS b2
         FROM old_facts JOIN item_old USING (item_id), mu_old GROUP BY user_id),
genre_old AS (SELECT genres, avg(rating - mu - b1 - b2) AS b3
          FROM old_facts JOIN item_old USING (item_id) JOIN user_old USING (user_id), mu_old GROUP BY genres),
scored_old AS (SELECT m.item_id, coalesce(b1, 0) + coalesce(b3, 0) AS score FROM movies m LEFT JOIN item_old i ON m.item_id = i.item_id
           LEFT JOIN genre_old g ON m.genres IS NOT DISTINCT FROM g.genres),
list_old AS (SELECT user_id, item_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS position
         FROM (SELECT user_id, item_id, score FROM user_old, scored_old) p
         WHERE NOT EXISTS (SELECT 1 FROM old_facts f WHERE f.user_id = p.user_id AND f.item_id = p.item_id)
         QUALIFY position <= 10),
mu_new AS (SELECT avg(rating) AS mu FROM new_facts),
item_new AS (SELECT item_id, sum(rating - mu) / (count(*) + 4) AS b1 FROM new_facts, mu_new GROUP BY item_id),
user_new AS (SELECT user_id, sum(rating - mu - b1) / (count(*) + 5.25) AS b2
         FROM new_facts JOIN item_new USING (item_id), mu_new GROUP BY user_id),
genre_new AS (SELECT genres, avg(rating - mu - b1 - b2) AS b3
          FROM new_facts JOIN item_new USING (item_id) JOIN user_new USING (user_id), mu_new GROUP BY genres),
scored_new AS (SELECT m.item_id, coalesce(b1, 0) + coalesce(b3, 0) AS score FROM catalogue m LEFT JOIN item_new i ON m.item_id = i.item_id
           LEFT JOIN genre_new g ON m.genres IS NOT DISTINCT FROM g.genres),
list_new AS (SELECT user_id, item_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS position
         FROM (SELECT user_id, item_id, score FROM user_new, scored_new) p
         WHERE NOT EXISTS (SELECT 1 FROM new_facts f WHERE f.user_id = p.user_id AND f.item_id = p.item_id)
         QUALIFY position <= 10)
SELECT user_id, item_id, c.title, o.position AS old_position, n.position AS new_position
FROM list_old o FULL JOIN list_new n USING (user_id, item_id) LEFT JOIN catalogue c USING (item_id)
WHERE o.position IS DISTINCT FROM n.position
