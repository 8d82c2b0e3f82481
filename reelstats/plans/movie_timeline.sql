-- Daily count and mean of movie 5's counted ratings.
SELECT DATE '1970-01-01' + CAST(floor(CAST(timestamp AS DOUBLE) / 86400) AS INTEGER) AS date,
       count(*) AS cnt, avg(rating::DOUBLE) AS avg_rating
FROM ratings
WHERE movieId = 5 AND timestamp IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY 1
ORDER BY 1
