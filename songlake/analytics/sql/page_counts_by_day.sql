-- Daily actions and distinct logged-in users per page.
SELECT CAST(epoch_ms(ts) AS DATE) AS day, page, count(*) AS actions,
  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1, 2
