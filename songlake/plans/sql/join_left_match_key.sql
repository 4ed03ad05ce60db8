-- Staged plays left-joined to the lookup on the match key, before the distinct.
SELECT p.start_time, p.user_id, p.level, p.session_id, p.location, p.user_agent, l.song_id, l.artist_id, p.match_key
FROM {{staged_plays}} p LEFT JOIN (SELECT * FROM {{song_lookup}} x WHERE match_key IS NOT NULL) l ON p.match_key = l.match_key
