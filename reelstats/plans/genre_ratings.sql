-- Weighted mean rating per genre over movies present in the catalogue.
WITH totals AS (
  SELECT movieId, sum(rating::DOUBLE) AS rsum, count(*) AS rcnt
  FROM ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY movieId
), movie_genre AS (
  SELECT DISTINCT movieId, g AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies)
  WHERE g <> '' AND g <> '(no genres listed)'
), per_genre AS (
  SELECT genre, sum(rsum) AS rsum, sum(rcnt) AS rcnt
  FROM totals JOIN movie_genre USING (movieId)
  GROUP BY genre
)
SELECT genre, rsum / rcnt AS avg_rating, rcnt,
       CAST(row_number() OVER (ORDER BY rsum / rcnt DESC, genre ASC) AS INTEGER) AS rank
FROM per_genre
WHERE rcnt >= 1
