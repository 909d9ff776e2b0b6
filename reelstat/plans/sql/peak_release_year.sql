-- uses split_features
-- Release year(s) with the highest median per-item rating count.
, x AS (SELECT item_id, max(release_year) AS release_year, count(*) AS x FROM dev
        WHERE release_year IS NOT NULL GROUP BY item_id),
m AS (SELECT release_year, CAST(quantile_cont(x, 0.5) AS DOUBLE) AS median_n FROM x GROUP BY release_year)
SELECT release_year, median_n FROM m WHERE median_n = (SELECT max(median_n) FROM m)
