-- Users behind each 12-second window in which a movie got at least three one-star messages.
WITH txt AS (
  SELECT partition, "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM rating_messages
), js AS (
  SELECT partition, "offset", CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM txt
), parsed AS (
  SELECT partition, "offset",
         CASE WHEN json_type(j, '$.userId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.userId') AS BIGINT) END AS userId,
         CASE WHEN json_type(j, '$.movieId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.movieId') AS BIGINT) END AS movieId,
         CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(json_extract(j, '$.rating') AS DOUBLE) AS FLOAT) END AS rating,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS timestamp
  FROM js
)
, stars AS (
  SELECT make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000) AS window_start, movieId, userId
  FROM parsed WHERE rating = 1.0 AND movieId IS NOT NULL AND timestamp IS NOT NULL
), bombs AS (
  SELECT window_start, movieId FROM stars GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT s.window_start, s.window_start + INTERVAL 12 SECOND AS window_end, s.movieId, s.userId, count(*) AS messages
FROM stars s JOIN bombs b ON s.window_start = b.window_start AND s.movieId = b.movieId
WHERE s.userId IS NOT NULL
GROUP BY 1, 2, 3, 4
