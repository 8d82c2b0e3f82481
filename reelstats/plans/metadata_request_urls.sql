-- Lookup URL per linked movie under the default service root.
SELECT movieId, tmdbId, 'http://metadata-service/3/movie/' || CAST(tmdbId AS VARCHAR) || '?language=en-US' AS url
FROM links WHERE tmdbId IS NOT NULL
