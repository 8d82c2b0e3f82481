-- Each movie's mean rating with and without ratings in a rating drop, a rating bomb or a user flood.
WITH counted AS (
  SELECT userId, movieId, rating::DOUBLE AS rating, floor(timestamp / 86400.0)::BIGINT AS day,
    make_timestamp(floor(timestamp / 12.0)::BIGINT * 12000000) AS w
  FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
), drops AS MATERIALIZED (SELECT DISTINCT movieId, day FROM ({{rating_drop_detection}})),
bombs AS MATERIALIZED (SELECT movieId, window_start AS w FROM ({{historical_rating_bombs}})),
floods AS MATERIALIZED (SELECT userId, window_start AS w FROM ({{historical_user_floods}})),
tagged AS (
  SELECT c.movieId, rating, d.day IS NOT NULL OR (b.w IS NOT NULL AND rating = 1.0) OR f.w IS NOT NULL AS suspect
  FROM counted c LEFT JOIN drops d ON c.movieId = d.movieId AND c.day = d.day
  LEFT JOIN bombs b ON c.movieId = b.movieId AND c.w = b.w
  LEFT JOIN floods f ON c.userId = f.userId AND c.w = f.w
)
SELECT movieId, count(*) AS rcnt, avg(rating) AS avg_rating, count(*) FILTER (suspect) AS suspect_cnt, avg(rating) FILTER (NOT suspect) AS clean_avg
FROM tagged GROUP BY movieId
