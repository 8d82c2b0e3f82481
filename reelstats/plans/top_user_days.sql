-- The twelve busiest user-days, ranked.
WITH ud AS (
  SELECT userId, CAST(floor(CAST(timestamp AS DOUBLE) / 86400) AS INTEGER) AS day, count(*) AS cnt
  FROM ratings
  WHERE userId IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, userId, day) AS INTEGER) AS rank,
       userId, DATE '1970-01-01' + day AS date, cnt
FROM ud ORDER BY cnt DESC, userId, day LIMIT 12
