-- Both detectors' final alerts: rating bombs keyed by movie, floods keyed by user.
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
SELECT 'rating_bomb' AS kind, make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000) AS window_start,
       make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000 + 12000000) AS window_end, movieId AS key_id, count(*) AS count
FROM parsed WHERE rating = 1.0 AND movieId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
UNION ALL
SELECT 'user_flood' AS kind, make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000) AS window_start,
       make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000 + 12000000) AS window_end, userId AS key_id, count(*) AS count
FROM parsed WHERE userId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
