-- 12-second windows in which a user sent at least five ratings of any value.
SELECT make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000) AS window_start,
       make_timestamp(CAST(floor(CAST(timestamp AS DOUBLE) / 12) AS BIGINT) * 12000000 + 12000000) AS window_end,
       userId, count(*) AS count_user
FROM ratings
WHERE userId IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 5
