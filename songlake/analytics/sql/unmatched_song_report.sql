-- (song, artist) pairs of plays whose key no catalog row holds.
WITH keys AS (SELECT DISTINCT match_key FROM {{song_lookup}} l WHERE match_key IS NOT NULL)
SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {{staged_plays}} s WHERE match_key IS NULL OR match_key NOT IN (SELECT match_key FROM keys)
GROUP BY song, artist
