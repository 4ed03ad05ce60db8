-- Sessions, mean and longest plays per session, by the level of the session's first play.
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL),
f AS (
  SELECT userId, sessionId, level, row_number() OVER (
    PARTITION BY userId, sessionId ORDER BY ts, CASE level WHEN 'paid' THEN 0 WHEN 'free' THEN 1 ELSE 2 END, level) AS rn
  FROM p
),
c AS (SELECT userId, sessionId, count(*) AS n FROM p GROUP BY 1, 2)
SELECT f.level, count(*) AS sessions, avg(n) AS avg_plays, max(n) AS max_plays
FROM f JOIN c USING (userId, sessionId) WHERE rn = 1 GROUP BY f.level
