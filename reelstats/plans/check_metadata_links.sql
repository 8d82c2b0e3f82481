-- Links whose metadata is shared by two movies, or names another external id or release year.
WITH answers AS (
  SELECT tmdbId, body::JSON AS j FROM metadata_api
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END
), known AS (
  SELECT tmdbId, CASE WHEN json_type(j, '$.imdb_id') = 'VARCHAR' THEN nullif(j ->> '$.imdb_id', '') END AS imdb,
    CASE WHEN json_type(j, '$.release_date') = 'VARCHAR' AND regexp_full_match(j ->> '$.release_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN year(TRY_CAST(j ->> '$.release_date' AS DATE)) END AS released
  FROM answers
), checks AS (
  SELECT l.movieId, l.tmdbId, count(*) OVER (PARTITION BY l.tmdbId) > 1 AS shared,
    coalesce(imdb != 'tt' || imdbId, false) AS imdb_differs, coalesce(y.year != released, false) AS year_differs
  FROM links l LEFT JOIN known k ON k.tmdbId = l.tmdbId LEFT JOIN ({{movie_release_years}}) y ON y.movieId = l.movieId
  WHERE l.tmdbId IS NOT NULL
)
SELECT * FROM checks WHERE shared OR imdb_differs OR year_differs
