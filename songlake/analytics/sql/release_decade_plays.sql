-- Plays, listeners and songs per release decade of the matched song.
SELECT CASE WHEN s.year IS NULL OR s.year = 0 THEN 'unknown' ELSE CAST(CAST(floor(s.year / 10) * 10 AS BIGINT) AS VARCHAR) END AS decade,
  count(*) AS plays, count(DISTINCT f.user_id) AS listeners, count(DISTINCT f.song_id) AS songs
FROM {{songplays_fact}} f JOIN {{songs_unique_by_id}} s ON f.song_id = s.song_id
GROUP BY 1
