-- Songplays fact matched field by field on title, artist name and length.
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog),
lookup AS (
  SELECT s.song_id, s.artist_id, s.title, a.artist_name, s.duration
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
),
plays AS (
  SELECT epoch_ms(ts) AS start_time, userId AS user_id, level, sessionId AS session_id, location,
         userAgent AS user_agent, song, artist, length
  FROM listen_events WHERE page = 'NextSong'
),
fact AS (
  SELECT DISTINCT p.start_time, p.user_id, p.level, l.song_id, l.artist_id, p.session_id, p.location, p.user_agent
  FROM plays p LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
)
SELECT *, CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year FROM fact
