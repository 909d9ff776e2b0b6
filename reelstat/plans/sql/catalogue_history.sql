-- Versions of each movie's title and genres with the days they were valid.
WITH cl AS (SELECT DISTINCT file_name, line_no, line FROM movie_lines),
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
, daily AS (
  SELECT item_id, day, arg_max({'title': title, 'genres': genres}, (file_name, line_no)) AS v
  FROM (SELECT *, CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day FROM caccepted)
  GROUP BY item_id, day),
states AS (SELECT item_id, CAST(NULL AS DATE) AS day, title, genres FROM movies
           UNION ALL SELECT item_id, day, v.title, v.genres FROM daily),
marked AS (SELECT *, row_number() OVER o AS n, lag(title) OVER o AS old_title, lag(genres) OVER o AS old_genres
           FROM states WINDOW o AS (PARTITION BY item_id ORDER BY day NULLS FIRST)),
kept AS (SELECT * FROM marked WHERE n = 1 OR title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres)
SELECT item_id, CAST(row_number() OVER o AS INTEGER) AS version, title, genres, day AS valid_from, lead(day) OVER o AS valid_to
FROM kept WINDOW o AS (PARTITION BY item_id ORDER BY day NULLS FIRST)
