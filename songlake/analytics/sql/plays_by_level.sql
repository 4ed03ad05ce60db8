-- Fact rows, listeners and matched rows per level.
SELECT level, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(song_id) AS matched_plays
FROM {{songplays_fact}} f GROUP BY level
