-- The ten most played catalog songs of the fact.
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays, listeners
FROM (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM {{songplays_fact}} f WHERE song_id IS NOT NULL GROUP BY song_id)
ORDER BY rank LIMIT 10
