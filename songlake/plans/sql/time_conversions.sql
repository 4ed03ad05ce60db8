-- Time conversions of every play and the decimal text of its length.
SELECT ts, ts / 1000 AS seconds, epoch_ms(ts) AS start_time,
  CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(dayofyear(epoch_ms(ts)) AS INTEGER) AS day,
  CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS weekofyear, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
  CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS weekday,
  length, CAST(length AS VARCHAR) AS length_text
FROM listen_events WHERE page = 'NextSong'
