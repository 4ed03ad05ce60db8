-- Consecutive plays within app sessions, identical rows counted once.
WITH p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL),
o AS (
  SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist FROM p
  WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS LAST, song NULLS LAST, artist NULLS LAST,
               level NULLS LAST, length NULLS LAST)
)
SELECT song, artist, next_song, next_artist, count(*) AS transitions FROM o WHERE next_song IS NOT NULL GROUP BY ALL
