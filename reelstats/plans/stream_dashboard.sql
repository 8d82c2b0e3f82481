-- Traffic, active users, mean rating and alerts of each 12-second window with a message sent within a day of arrival.
WITH counted AS (
  SELECT p.*, make_timestamp(CAST(floor(CAST(p.timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000) AS window_start
  FROM ({{parse_rating_messages}}) p JOIN rating_messages m USING (partition, "offset")
  WHERE abs(epoch_us(m.timestamp)::HUGEINT - p.timestamp::HUGEINT * 1000000) <= 86400::HUGEINT * 1000000
), traffic AS (
  SELECT window_start, count(*) AS messages, count(DISTINCT userId) AS users, count(DISTINCT movieId) AS movies,
         avg(rating::DOUBLE) FILTER (rating BETWEEN 0.5 AND 5.0) AS avg_rating
  FROM counted GROUP BY 1
), bombs AS (SELECT window_start, count(*) AS bombs FROM ({{stream_rating_bombs}}) GROUP BY 1),
floods AS (SELECT window_start, count(*) AS floods FROM ({{stream_user_floods}}) GROUP BY 1)
SELECT window_start, window_start + INTERVAL 12 SECOND AS window_end, messages, users, movies, avg_rating,
       coalesce(bombs, 0) AS bombs, coalesce(floods, 0) AS floods
FROM traffic LEFT JOIN bombs USING (window_start) LEFT JOIN floods USING (window_start)
