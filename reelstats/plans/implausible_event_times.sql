-- Messages whose payload time is missing, in milliseconds, or more than a day from the broker time.
WITH txt AS (
  SELECT partition, "offset", "timestamp" AS broker_time, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM rating_messages
), js AS (
  SELECT partition, "offset", broker_time, CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM txt
), parsed AS (
  SELECT partition, "offset", broker_time,
         CASE WHEN json_type(j, '$.userId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.userId') AS BIGINT) END AS userId,
         CASE WHEN json_type(j, '$.movieId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.movieId') AS BIGINT) END AS movieId,
         CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(json_extract(j, '$.rating') AS DOUBLE) AS FLOAT) END AS rating,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS timestamp
  FROM js
)
, judged AS (
  SELECT partition, "offset", timestamp, broker_time,
         CAST(floor(epoch(broker_time)) AS BIGINT) - timestamp AS lag_seconds,
         CASE WHEN timestamp IS NULL AND (userId IS NOT NULL OR movieId IS NOT NULL OR rating IS NOT NULL) THEN 'missing_time'
              WHEN timestamp >= 100000000000 AND abs(CAST(floor(epoch(broker_time)) AS BIGINT) - CAST(floor(timestamp / 1000) AS BIGINT)) <= 86400 THEN 'milliseconds'
              WHEN CAST(floor(epoch(broker_time)) AS BIGINT) - timestamp < -86400 THEN 'future'
              WHEN CAST(floor(epoch(broker_time)) AS BIGINT) - timestamp > 86400 THEN 'past' END AS reason
  FROM parsed
)
SELECT * FROM judged WHERE reason IS NOT NULL
