-- Daily active logged-in users, plays and visitor actions.
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
  count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(*) FILTER (WHERE userId = '') AS visitors_actions
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
