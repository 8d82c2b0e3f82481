-- Mean rating of each genre by month of rating, and over that month and the eleven before it.
WITH genres AS (SELECT movieId, genre FROM ({{movie_genres}})),
monthly AS (
  SELECT genre, date_trunc('month', make_timestamp(timestamp * 1000000))::DATE AS month, count(*) AS rcnt, sum(rating::DOUBLE) AS total
  FROM ratings JOIN genres USING (movieId)
  WHERE timestamp IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY ALL
)
SELECT a.genre, a.month, any_value(a.rcnt) AS rcnt, any_value(a.total / a.rcnt) AS avg_rating, sum(b.total) / sum(b.rcnt) AS avg_12m
FROM monthly a JOIN monthly b ON a.genre = b.genre AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month
GROUP BY a.genre, a.month
