-- Monthly listeners and paid listeners.
SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
  count(DISTINCT userId) AS listeners,
  count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_listeners,
  count(*) AS plays
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2
