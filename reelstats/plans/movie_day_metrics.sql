-- Movie-days with the movie's all-time baseline and the drop metrics, before thresholds.
WITH daily AS (
  SELECT movieId, CAST(floor(CAST(timestamp AS DOUBLE) / 86400) AS INTEGER) AS day,
         count(*) AS cnt, sum(rating::DOUBLE) AS dsum
  FROM ratings
  WHERE movieId IS NOT NULL AND timestamp IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY 1, 2
), m AS (
  SELECT movieId, day, cnt, dsum / cnt AS day_avg,
         sum(dsum) OVER (PARTITION BY movieId) / sum(cnt) OVER (PARTITION BY movieId) AS movie_avg,
         sum(cnt) OVER (PARTITION BY movieId) AS movie_cnt
  FROM daily
)
SELECT movieId, day, cnt, day_avg, movie_avg, CAST(movie_cnt AS BIGINT) AS movie_cnt,
       movie_avg - day_avg AS deviation, cnt / movie_cnt AS share, cnt * (movie_avg - day_avg) AS score
FROM m
