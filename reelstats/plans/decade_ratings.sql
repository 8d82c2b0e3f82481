-- Release-year totals rolled up to decades.
WITH totals AS (
  SELECT movieId, sum(rating::DOUBLE) AS rsum, count(*) AS rcnt
  FROM ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY movieId
), years AS (
  SELECT movieId, TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER) AS year FROM movies
)
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, sum(rsum) / sum(rcnt) AS avg_rating, sum(rcnt) AS rcnt
FROM totals JOIN years USING (movieId)
WHERE year BETWEEN 1920 AND 2015
GROUP BY 1
