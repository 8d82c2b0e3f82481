-- Year of the first "(dddd)" in each title, null when there is none.
SELECT movieId, TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER) AS year FROM movies
