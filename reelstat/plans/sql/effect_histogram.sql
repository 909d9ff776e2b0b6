-- uses split_features
-- Histogram (10 bins) of the fitted item-age effects.
, v AS (SELECT avg(t.rating - m.mu) AS x FROM train t CROSS JOIN (SELECT avg(rating) AS mu FROM train) m GROUP BY t.item_age),
g AS (SELECT min(x) AS mn, max(x) AS mx, CAST(max(x) - min(x) AS DOUBLE) / 9 AS w FROM v),
o AS (SELECT mn, mx, w, w / 2 + floor((mn - w / 2) / w) * w AS origin FROM g),
b AS (SELECT CASE WHEN o.mx = o.mn THEN 0 ELSE greatest(0, CAST(ceil((v.x - o.origin) / o.w - 1e-8) AS INTEGER) - 1) END AS bin
      FROM v CROSS JOIN o),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT unnest(generate_series(0, CASE WHEN mx = mn THEN 0 ELSE greatest(0, CAST(ceil((mx - origin) / w - 1e-8) AS INTEGER) - 1) END)) AS bin FROM o)
SELECT CAST(bins.bin AS INTEGER) AS bin,
       CASE WHEN o.mx = o.mn THEN o.mn ELSE o.origin + bins.bin * o.w END AS lo,
       CASE WHEN o.mx = o.mn THEN o.mx ELSE o.origin + (bins.bin + 1) * o.w END AS hi,
       coalesce(c.n, 0) AS n
FROM bins CROSS JOIN o
LEFT JOIN c ON c.bin = bins.bin
