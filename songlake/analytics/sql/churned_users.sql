-- Users with a confirmed cancellation: when, at which level, plays before it.
WITH c AS (
  SELECT userId, ts, level, row_number() OVER (
    PARTITION BY userId ORDER BY ts, CASE level WHEN 'paid' THEN 0 WHEN 'free' THEN 1 ELSE 2 END, level) AS rn
  FROM listen_events WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
)
SELECT c.userId, epoch_ms(c.ts) AS churn_time, c.level AS level_at_churn,
  (SELECT count(*) FROM listen_events p WHERE p.userId = c.userId AND p.page = 'NextSong' AND p.ts < c.ts) AS plays_before
FROM c WHERE rn = 1
