-- Distinct fact tuples of the matched plays.
SELECT DISTINCT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM {{join_left_match_key}} j
