-- Songs joined to every artist row of their artist.
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
SELECT s.artist_id, s.song_id, s.title, s.year, s.duration, a.artist_name, a.artist_location
FROM songs s JOIN artists a ON s.artist_id = a.artist_id
