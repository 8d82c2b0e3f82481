-- Rating-drop candidates at the default thresholds (cnt >= 30, movie_avg >= 3.3, deviation >= 0.8).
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
), drops AS (
  SELECT m.movieId, movies.title, m.day, DATE '1970-01-01' + m.day AS date, m.cnt, m.day_avg, m.movie_avg,
         m.movie_avg - m.day_avg AS deviation, m.cnt / m.movie_cnt AS share, m.cnt * (m.movie_avg - m.day_avg) AS score
  FROM m JOIN movies USING (movieId)
  WHERE m.cnt >= 30 AND m.movie_avg >= 3.3 AND m.movie_avg - m.day_avg >= 0.8
)
SELECT * FROM drops
