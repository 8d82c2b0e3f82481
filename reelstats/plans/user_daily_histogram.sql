-- 49 log-spaced bins of ratings per user-day from 1 to the maximum; empty bins kept.
WITH ud AS (
  SELECT userId, CAST(floor(CAST(timestamp AS DOUBLE) / 86400) AS INTEGER) AS day, count(*) AS cnt
  FROM ratings
  WHERE userId IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY 1, 2
)
, mx AS (SELECT max(cnt) AS mx FROM ud)
, binned AS (
  SELECT CASE WHEN mx <= 1 THEN 0
              ELSE CAST(least(48, greatest(0, floor(49 * ln(cnt) / ln(mx) + 1e-9))) AS INTEGER) END AS bin
  FROM ud, mx
)
, frame AS (SELECT CAST(i AS INTEGER) AS bin, mx FROM range(49) t(i), mx WHERE i < CASE WHEN mx <= 1 THEN 1 ELSE 49 END)
SELECT frame.bin,
       pow(mx, frame.bin / 49.0) AS lo,
       CASE WHEN mx <= 1 THEN 1.0 ELSE pow(mx, (frame.bin + 1) / 49.0) END AS hi,
       count(binned.bin) AS user_days
FROM frame LEFT JOIN binned ON binned.bin = frame.bin
GROUP BY frame.bin, mx
ORDER BY frame.bin
