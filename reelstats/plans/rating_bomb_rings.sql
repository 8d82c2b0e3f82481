-- Rings of users who were together in at least two rating bombs, directly or through others.
WITH RECURSIVE parts AS MATERIALIZED (
  SELECT userId, window_start, movieId FROM ({{rating_bomb_participants}})
), links AS MATERIALIZED (
  SELECT a.userId AS a, b.userId AS b FROM parts a JOIN parts b USING (window_start, movieId)
  GROUP BY 1, 2 HAVING count(*) >= 2 OR a.userId = b.userId
), reach AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
), rings AS (SELECT a AS userId, min(b) AS ring_id FROM reach GROUP BY 1)
SELECT userId, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, bombs
FROM rings JOIN (SELECT userId, count(*) AS bombs FROM parts GROUP BY 1) USING (userId)
