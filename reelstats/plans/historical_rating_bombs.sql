-- 12-second windows in which a movie received at least three ratings of exactly 1.0.
SELECT make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000) AS window_start,
       make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000 + 12000000) AS window_end,
       movieId, count(*) AS count_1_star
FROM ratings
WHERE rating = 1.0 AND movieId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 3
