-- Plays under the fact's column names.
SELECT userId AS user_id, sessionId AS session_id, userAgent AS user_agent, level, location, ts
FROM listen_events WHERE page = 'NextSong'
