-- Log rows that are song plays.
SELECT * FROM listen_events WHERE page = 'NextSong'
