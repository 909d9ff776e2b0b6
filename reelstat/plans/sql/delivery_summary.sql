-- Per delivery file: rows, lines, accepted, quarantined, repeated and late lines.
WITH raw AS (SELECT file_name, count(*) AS n_rows FROM rating_lines GROUP BY file_name),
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
delivered AS (SELECT *, epoch(strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')) AS instant
              FROM accepted)
SELECT r.file_name, r.n_rows, count(*) AS n_lines, count(*) FILTER (WHERE p.accepted) AS accepted,
       count(*) FILTER (WHERE NOT p.accepted) AS quarantined, r.n_rows - count(*) AS repeated,
       count(*) FILTER (WHERE p.accepted AND epoch(strptime(regexp_extract(p.file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')) - p.ts > 7 * 86400) AS late
FROM raw r JOIN parsed p ON p.file_name = r.file_name GROUP BY r.file_name, r.n_rows
