-- uses split_features
-- Mean rating +/- two standard errors per genre combination with at least 10,000 ratings.
, g AS (SELECT genres, count(*) AS n, avg(rating) AS avg, stddev_samp(rating) / sqrt(count(*)) AS se
        FROM dev GROUP BY genres HAVING count(*) >= 10000)
SELECT genres, n, avg, se, avg - 2 * se AS lo, avg + 2 * se AS hi,
       CAST(row_number() OVER (ORDER BY avg, genres NULLS LAST) AS INTEGER) AS position
FROM g
