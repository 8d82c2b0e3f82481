-- Each user's latest rating of each movie over history, new files and the stream; no time is oldest, equal times keep the higher rating.
WITH candidates AS (
  SELECT userId, movieId, rating, timestamp FROM ({{clean_ratings_with_time}})
  UNION ALL SELECT userId, movieId, rating, timestamp FROM ({{parse_rating_lines}}) WHERE valid
  UNION ALL SELECT userId, movieId, rating, timestamp FROM ({{land_rating_stream}})
)
SELECT userId, movieId, rating, timestamp FROM candidates
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC NULLS LAST, rating DESC) = 1
