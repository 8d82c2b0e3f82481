-- Typed ratings decoded from the JSON messages, with the payload time as event time.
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
SELECT partition, "offset", userId, movieId, rating, timestamp, make_timestamp(timestamp * 1000000) AS event_time FROM parsed
