-- Cleaned ratings with the seeded MD5 split: test when md5('42:userId:movieId') starts at or above 'cccd'.
SELECT userId, movieId, rating,
       substr(md5(concat_ws(':', '42', CAST(userId AS VARCHAR), CAST(movieId AS VARCHAR))), 1, 4) >= 'cccd' AS is_test
FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating >= 0.5 AND rating <= 5.0
