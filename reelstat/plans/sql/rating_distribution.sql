-- uses split_features
-- Development rows per rating value.
SELECT rating, count(*) AS n FROM dev GROUP BY rating
