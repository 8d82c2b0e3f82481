-- Exact interpolated quantiles and maximum of ratings per user-day.
WITH ud AS (
  SELECT userId, CAST(floor(CAST(timestamp AS DOUBLE) / 86400) AS INTEGER) AS day, count(*) AS cnt
  FROM ratings
  WHERE userId IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT quantile_cont(cnt, 0.5) AS median, quantile_cont(cnt, 0.95) AS p95, quantile_cont(cnt, 0.99) AS p99,
       max(cnt) AS max_cnt, count(*) AS user_days
FROM ud
