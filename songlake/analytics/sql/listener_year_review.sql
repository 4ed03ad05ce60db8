-- Every listener's year: plays, seconds, top song, five favourite artists and busiest day.
WITH plays AS (
  SELECT userId, CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(epoch_ms(ts) AS DATE) AS day, song, artist, length
  FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '')
),
songs AS (
  SELECT userId, year, song, artist FROM plays WHERE song IS NOT NULL GROUP BY userId, year, song, artist
  QUALIFY row_number() OVER (PARTITION BY userId, year ORDER BY count(*) DESC, song, artist NULLS LAST) = 1
),
artists AS (
  SELECT userId, year, artist, row_number() OVER (PARTITION BY userId, year ORDER BY count(*) DESC, artist) AS place
  FROM plays WHERE artist IS NOT NULL GROUP BY userId, year, artist QUALIFY place <= 5
),
lists AS (SELECT userId, year, list(artist ORDER BY place) AS top_artists FROM artists GROUP BY ALL),
days AS (
  SELECT userId, year, day FROM plays GROUP BY userId, year, day QUALIFY row_number() OVER (PARTITION BY userId, year ORDER BY count(*) DESC, day) = 1
),
totals AS (SELECT userId, year, count(*) AS plays, coalesce(sum(length), 0.0) AS seconds FROM plays GROUP BY ALL)
SELECT userId, year, plays, seconds, song AS top_song, artist AS top_song_artist, coalesce(top_artists, []) AS top_artists, day AS busiest_day
FROM totals LEFT JOIN songs USING (userId, year) LEFT JOIN lists USING (userId, year) LEFT JOIN days USING (userId, year)
