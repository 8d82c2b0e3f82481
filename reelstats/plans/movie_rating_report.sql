-- Genre, release-year and decade reports as one long table.
WITH totals AS (
  SELECT movieId, sum(rating::DOUBLE) AS rsum, count(*) AS rcnt
  FROM ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY movieId
), movie_genre AS (
  SELECT DISTINCT movieId, g AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies)
  WHERE g <> '' AND g <> '(no genres listed)'
), years AS (
  SELECT movieId, TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER) AS year FROM movies
), year_totals AS (
  SELECT year, sum(rsum) AS rsum, sum(rcnt) AS rcnt
  FROM totals JOIN years USING (movieId)
  WHERE year BETWEEN 1920 AND 2015
  GROUP BY year
)
SELECT 'genre' AS report, genre AS bucket, sum(rsum) / sum(rcnt) AS avg_rating, sum(rcnt) AS rcnt
FROM totals JOIN movie_genre USING (movieId) GROUP BY genre
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), rsum / rcnt, rcnt FROM year_totals
UNION ALL
SELECT 'decade', CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR), sum(rsum) / sum(rcnt), sum(rcnt)
FROM year_totals GROUP BY floor(year / 10)
