-- Rows failing each validation rule.
SELECT 'null_ts' AS rule, count(*) FILTER (WHERE ts IS NULL) AS failing_rows FROM listen_events
UNION ALL SELECT 'play_without_song', count(*) FILTER (WHERE page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL)) FROM listen_events
UNION ALL SELECT 'play_without_user', count(*) FILTER (WHERE page = 'NextSong' AND (userId IS NULL OR userId = '')) FROM listen_events
UNION ALL SELECT 'nonpositive_length', count(*) FILTER (WHERE page = 'NextSong' AND length <= 0) FROM listen_events
UNION ALL SELECT 'ts_out_of_range', count(*) FILTER (WHERE ts < 946684800000 OR ts > 4102444800000) FROM listen_events
