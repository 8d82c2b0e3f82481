-- One row per movie: catalogue, external ids, the metadata service's fields by exact JSON type, rating totals.
WITH answers AS (
  SELECT tmdbId, body::JSON AS j FROM metadata_api
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END
), known AS (
  SELECT tmdbId,
    CASE WHEN json_type(j, '$.original_title') = 'VARCHAR' THEN j ->> '$.original_title' END AS original_title,
    CASE WHEN json_type(j, '$.original_language') = 'VARCHAR' THEN j ->> '$.original_language' END AS original_language,
    CASE WHEN json_type(j, '$.release_date') = 'VARCHAR' AND regexp_full_match(j ->> '$.release_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN TRY_CAST(j ->> '$.release_date' AS DATE) END AS release_date,
    CASE WHEN json_type(j, '$.runtime') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.runtime')::BIGINT END AS runtime,
    CASE WHEN json_type(j, '$.vote_average') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.vote_average')::DOUBLE END AS vote_average
  FROM answers
), totals AS (
  SELECT movieId, count(*) AS rcnt, avg(rating::DOUBLE) AS avg_rating FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY movieId
)
SELECT m.movieId, title, genres, TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER) AS year, imdbId, l.tmdbId,
  k.tmdbId IS NOT NULL AS has_metadata, original_title, original_language, release_date, runtime, vote_average,
  coalesce(rcnt, 0) AS rcnt, avg_rating
FROM movies m LEFT JOIN links l ON l.movieId = m.movieId LEFT JOIN known k ON k.tmdbId = l.tmdbId LEFT JOIN totals t ON t.movieId = m.movieId
