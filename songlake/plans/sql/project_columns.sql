-- The songs columns of every catalog record, repeats kept.
SELECT song_id, title, artist_id, year, duration FROM song_catalog
