-- Plays with start time and match key derived.
SELECT userId, sessionId, song, artist, length, ts, epoch_ms(ts) AS start_time,
       song || artist || CAST(length AS VARCHAR) AS match_key
FROM listen_events WHERE page = 'NextSong'
