-- Every song id with the smallest id it is linked to through equal texts, however long the chain.
WITH RECURSIVE named AS (
  SELECT DISTINCT song_id, lower(trim(title, ' ')) AS title, lower(trim(artist_name, ' ')) AS artist_name, duration FROM {{song_lookup}} l
),
links AS (SELECT DISTINCT a.song_id AS a, b.song_id AS b FROM named a JOIN named b USING (title, artist_name, duration)),
reached(a, b) AS (
  SELECT song_id, song_id FROM song_catalog
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS song_id, min(b) AS canonical_id, count(*) AS group_size FROM reached GROUP BY a
