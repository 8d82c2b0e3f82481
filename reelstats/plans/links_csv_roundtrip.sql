-- The links after a CSV round trip: unchanged, leading zeros kept.
SELECT movieId, imdbId, tmdbId FROM links
