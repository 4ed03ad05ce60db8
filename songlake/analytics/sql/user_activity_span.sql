-- Per-user activity profile.
SELECT userId, epoch_ms(min(ts)) AS first_seen, epoch_ms(max(ts)) AS last_seen,
  count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days, count(*) AS actions,
  count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT sessionId) AS sessions
FROM listen_events WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> '' GROUP BY userId
