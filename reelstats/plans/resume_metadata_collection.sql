-- External ids that still need a lookup, those of the most rated movies first.
WITH finished AS (
  SELECT tmdbId FROM metadata_api
  WHERE status = 404 OR (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END)
), waiting AS (
  SELECT tmdbId, count(*) AS movies, coalesce(sum(rcnt), 0)::BIGINT AS rcnt
  FROM links LEFT JOIN ({{movie_totals}}) USING (movieId)
  WHERE tmdbId IS NOT NULL AND tmdbId NOT IN (SELECT tmdbId FROM finished) GROUP BY tmdbId
)
SELECT row_number() OVER (ORDER BY rcnt DESC, tmdbId) AS rank, tmdbId, movies, rcnt FROM waiting
