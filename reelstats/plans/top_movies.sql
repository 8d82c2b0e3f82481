-- Ten highest mean ratings; a null movieId is its own group; null means rank last.
WITH per_movie AS (
  SELECT movieId, avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating::DOUBLE END) AS avg_rating
  FROM ratings GROUP BY movieId
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movieId ASC NULLS LAST) AS INTEGER) AS rank,
       movieId, avg_rating
FROM per_movie
ORDER BY avg_rating DESC NULLS LAST, movieId ASC NULLS LAST
LIMIT 10
