-- uses split_features
-- Holdout sizes before and after coverage repair.
SELECT 'outer' AS level, count(*) AS n_rows,
       count(*) FILTER (WHERE outer_held) AS held_before,
       count(*) FILTER (WHERE outer_reason IS NOT NULL) AS moved,
       count(*) FILTER (WHERE outer_held) - count(*) FILTER (WHERE outer_reason IS NOT NULL) AS held_after
FROM features
UNION ALL
SELECT 'inner', count(*), count(*) FILTER (WHERE inner_held),
       count(*) FILTER (WHERE inner_reason IS NOT NULL),
       count(*) FILTER (WHERE inner_held) - count(*) FILTER (WHERE inner_reason IS NOT NULL)
FROM features WHERE split <> 'validation'
