-- The hundred song pairs held by the most sessions (all pairs counted by brute force).
WITH s AS (SELECT DISTINCT user_id, session_id, song_id FROM {{songplays_fact}} f WHERE song_id IS NOT NULL),
p AS (
  SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS sessions
  FROM s a JOIN s b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id < b.song_id
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, song_a, song_b) AS INTEGER) AS rank, song_a, song_b, sessions
FROM p ORDER BY rank LIMIT 100
