-- Release year parsed from each catalogue title.
SELECT item_id, title, CAST(NULLIF(regexp_extract(title, '\(+(\d{4})\)+\z', 1), '') AS INTEGER) AS release_year
FROM movies
