-- The ten most reported (song, artist) pairs, counted exactly.
SELECT CAST(row_number() OVER (ORDER BY n DESC, song, artist NULLS LAST) AS INTEGER) AS rank, song, artist, n AS plays_est
FROM (SELECT song, artist, count(*) AS n FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 10
