-- One summary row per (userId, sessionId).
SELECT userId, sessionId, epoch_ms(min(ts)) AS session_start, epoch_ms(max(ts)) AS session_end,
  count(*) AS actions, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listened_seconds
FROM listen_events WHERE ts IS NOT NULL GROUP BY userId, sessionId
