-- Ratings with user, movie and a rating in [0.5, 5.0] (NaN fails); timestamp dropped.
SELECT userId, movieId, rating
FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating >= 0.5 AND rating <= 5.0
