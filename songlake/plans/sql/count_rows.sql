-- Rows of each raw input.
SELECT 'song_raw' AS table_name, count(*) AS row_count FROM song_catalog
UNION ALL SELECT 'log_raw', count(*) FROM listen_events
