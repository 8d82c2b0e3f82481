-- Mean rating of each movie over the history and those ratings of the stream that the history does not hold.
WITH live AS (
  SELECT l.* FROM ({{land_rating_stream}}) l
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = l.userId AND r.movieId = l.movieId AND r.rating = l.rating AND r.timestamp = l.timestamp)
), both_sides AS (
  SELECT movieId, rating, 0 AS live FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  UNION ALL SELECT movieId, rating, 1 FROM live
)
SELECT movieId, count(*) FILTER (live = 0) AS stored_cnt, count(*) FILTER (live = 1) AS live_cnt, avg(rating::DOUBLE) AS avg_rating
FROM both_sides GROUP BY movieId
