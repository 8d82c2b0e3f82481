-- (user, movie) pairs stored more than once, with exact copies and distinct rating values.
WITH same AS (
  SELECT userId, movieId, rating, timestamp, count(*) AS n
  FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL
  GROUP BY userId, movieId, rating, timestamp
)
SELECT userId, movieId, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(DISTINCT CASE WHEN NOT isnan(rating) THEN rating END) AS distinct_ratings,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM same
GROUP BY userId, movieId
HAVING sum(n) > 1
