-- The 200 linked movies with the lowest movie ids.
SELECT movieId, tmdbId FROM links WHERE tmdbId IS NOT NULL ORDER BY movieId LIMIT 200
