-- One row per movie and distinct genre from the pipe-separated text.
SELECT DISTINCT movieId, g AS genre
FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies)
WHERE g <> '' AND g <> '(no genres listed)'
