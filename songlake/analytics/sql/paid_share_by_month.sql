-- Share of plays on the paid level per month.
SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
  count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
  count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
