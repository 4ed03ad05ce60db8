-- Plays staged for matching, with the text key song || artist || length.
SELECT epoch_ms(ts) AS start_time, userId AS user_id, level, sessionId AS session_id, location,
       userAgent AS user_agent, song, artist, length, ts,
       song || artist || CAST(length AS VARCHAR) AS match_key
FROM listen_events WHERE page = 'NextSong'
