-- Ratings per user and UTC day; any rating, duplicates counted.
WITH ud AS (
  SELECT userId, CAST(floor(CAST(timestamp AS DOUBLE) / 86400) AS INTEGER) AS day, count(*) AS cnt
  FROM ratings
  WHERE userId IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT userId, day, DATE '1970-01-01' + day AS date, cnt FROM ud
