-- Cleaned ratings keeping the timestamp.
SELECT userId, movieId, rating, timestamp
FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating >= 0.5 AND rating <= 5.0
