-- uses split_features
-- Histograms (30 bins) of user mean rating per activity cohort.
, v AS (SELECT cohort, x FROM (SELECT CASE WHEN u.n <= q.q1 THEN 'light' WHEN u.n <= q.q3 THEN 'middle' ELSE 'heavy' END AS cohort, u.mean_rating AS x FROM (SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM dev GROUP BY user_id) u CROSS JOIN (SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM (SELECT count(*) AS n FROM dev GROUP BY user_id)) q UNION ALL SELECT 'all', avg(rating) FROM dev GROUP BY user_id)),
g AS (SELECT cohort, min(x) AS mn, max(x) AS mx, CAST(max(x) - min(x) AS DOUBLE) / 29 AS w FROM v GROUP BY cohort),
o AS (SELECT cohort, mn, mx, w, w / 2 + floor((mn - w / 2) / w) * w AS origin FROM g),
b AS (SELECT v.cohort, CASE WHEN o.mx = o.mn THEN 0 ELSE greatest(0, CAST(ceil((v.x - o.origin) / o.w - 1e-8) AS INTEGER) - 1) END AS bin
      FROM v JOIN o ON v.cohort = o.cohort),
c AS (SELECT cohort, bin, count(*) AS n FROM b GROUP BY cohort, bin),
bins AS (SELECT cohort, unnest(generate_series(0, CASE WHEN mx = mn THEN 0 ELSE greatest(0, CAST(ceil((mx - origin) / w - 1e-8) AS INTEGER) - 1) END)) AS bin FROM o)
SELECT bins.cohort, CAST(bins.bin AS INTEGER) AS bin,
       CASE WHEN o.mx = o.mn THEN o.mn ELSE o.origin + bins.bin * o.w END AS lo,
       CASE WHEN o.mx = o.mn THEN o.mx ELSE o.origin + (bins.bin + 1) * o.w END AS hi,
       coalesce(c.n, 0) AS n
FROM bins JOIN o ON bins.cohort = o.cohort
LEFT JOIN c ON c.bin = bins.bin AND c.cohort = bins.cohort
