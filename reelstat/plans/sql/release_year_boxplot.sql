-- uses split_features
-- Box statistics of per-item rating counts per release year.
, x AS (SELECT item_id, max(release_year) AS release_year, count(*) AS x FROM dev
        WHERE release_year IS NOT NULL GROUP BY item_id),
q AS (SELECT release_year, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM x GROUP BY release_year),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.release_year, f.n,
       CAST(min(x.x) FILTER (WHERE x.x >= f.lf AND x.x <= f.uf) AS DOUBLE) AS low,
       CAST(f.q1 AS DOUBLE) AS q1, CAST(f.median AS DOUBLE) AS median, CAST(f.q3 AS DOUBLE) AS q3,
       CAST(max(x.x) FILTER (WHERE x.x >= f.lf AND x.x <= f.uf) AS DOUBLE) AS high,
       count(*) FILTER (WHERE x.x < f.lf OR x.x > f.uf) AS n_outliers
FROM f JOIN x ON f.release_year = x.release_year
GROUP BY f.release_year, f.n, f.q1, f.median, f.q3
