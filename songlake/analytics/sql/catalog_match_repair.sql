-- Plays without an exact catalog match that name a song but for case, outer blanks and rounding.
WITH lk AS (SELECT * FROM {{song_lookup}}),
p AS (
  SELECT song, artist, length, count(*) AS plays FROM {{staged_plays}} AS sp
  WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.match_key = sp.match_key) GROUP BY ALL
)
SELECT song, artist, length,
  CASE WHEN bool_or(duration = length) THEN 'text'
       WHEN bool_or(title = song AND artist_name = artist) THEN 'length' ELSE 'both' END AS cause,
  list_sort(list_distinct(list(song_id))) AS song_ids, any_value(plays) AS plays
FROM p JOIN lk ON lower(trim(title, ' ')) = lower(trim(song, ' ')) AND lower(trim(artist_name, ' ')) = lower(trim(artist, ' '))
  AND abs(duration - length) < 0.01
GROUP BY song, artist, length
