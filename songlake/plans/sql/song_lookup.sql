-- Catalog lookup: each song row with each artist row of its artist, and the match key.
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
SELECT s.song_id, s.title, s.artist_id, a.artist_name, s.duration,
       s.title || a.artist_name || CAST(s.duration AS VARCHAR) AS match_key
FROM songs s JOIN artists a ON s.artist_id = a.artist_id
