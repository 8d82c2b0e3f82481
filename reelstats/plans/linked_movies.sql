-- Movies that carry a metadata-service id.
SELECT movieId, tmdbId FROM links WHERE tmdbId IS NOT NULL
