-- All-time mean and count of counted ratings per non-null movie.
SELECT movieId,
       avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating::DOUBLE END) AS movie_avg,
       count(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN 1 END) AS movie_cnt
FROM ratings
WHERE movieId IS NOT NULL
GROUP BY movieId
