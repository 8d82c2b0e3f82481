-- Sum and count of counted ratings (not null, not NaN) per non-null movie.
SELECT movieId,
       coalesce(sum(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating::DOUBLE END), 0.0) AS rsum,
       count(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN 1 END) AS rcnt
FROM ratings
WHERE movieId IS NOT NULL
GROUP BY movieId
