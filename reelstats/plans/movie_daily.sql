-- Count and mean of counted ratings per movie and UTC day (day = floor(timestamp / 86400)).
SELECT movieId,
       CAST(floor(CAST(timestamp AS DOUBLE) / 86400) AS INTEGER) AS day,
       DATE '1970-01-01' + CAST(floor(CAST(timestamp AS DOUBLE) / 86400) AS INTEGER) AS date,
       count(*) AS cnt,
       avg(rating::DOUBLE) AS day_avg
FROM ratings
WHERE movieId IS NOT NULL AND timestamp IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY 1, 2, 3
