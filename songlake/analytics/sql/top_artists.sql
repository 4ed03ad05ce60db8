-- The ten most played catalog artists of the fact.
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, plays, listeners
FROM (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM {{songplays_fact}} f WHERE artist_id IS NOT NULL GROUP BY artist_id)
ORDER BY rank LIMIT 10
