-- Counted ratings per release year, 1920 to 2015.
WITH years AS (
  SELECT movieId, TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER) AS year FROM movies
)
SELECT year, count(*) AS rcnt
FROM ratings JOIN years USING (movieId)
WHERE rating IS NOT NULL AND NOT isnan(rating) AND year BETWEEN 1920 AND 2015
GROUP BY year
