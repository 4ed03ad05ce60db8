-- Monthly plays and seconds per user, identical rows counted once.
SELECT userId, CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
  count(*) AS plays, coalesce(sum(length), 0.0) AS seconds
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> '')
GROUP BY 1, 2, 3
