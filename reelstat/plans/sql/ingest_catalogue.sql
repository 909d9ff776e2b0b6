-- Accepted catalogue update lines split by the three-field rule.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM movie_lines),
b AS (SELECT *, regexp_replace(line, '\s+$', '') AS body FROM l),
s AS (SELECT *, strpos(body, '::') AS p1 FROM b),
t AS (SELECT *, CASE WHEN p1 > 0 THEN substr(body, p1 + 2) END AS rest FROM s),
u AS (SELECT *, strpos(rest, '::') AS p2 FROM t),
parsed AS (SELECT file_name, line_no, line, body,
                  trim(CASE WHEN p1 > 0 THEN left(body, p1 - 1) ELSE body END) AS id_s,
                  CASE WHEN p2 > 0 THEN left(rest, p2 - 1) ELSE coalesce(rest, '') END AS title,
                  CASE WHEN p2 > 0 THEN substr(rest, p2 + 2) ELSE '' END AS genres, p1
           FROM u),
accepted AS (SELECT file_name, line_no, CAST(id_s AS BIGINT) AS item_id, title, genres FROM parsed
             WHERE body <> '' AND NOT starts_with(ltrim(body), '#') AND p1 > 0
               AND regexp_full_match(id_s, '[+-]?[0-9]+') AND TRY_CAST(id_s AS BIGINT) IS NOT NULL AND title <> '')
SELECT file_name, line_no, item_id, title, genres FROM accepted
