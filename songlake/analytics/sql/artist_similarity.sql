-- For each artist the ten others whose listeners overlap most with its own.
WITH listens AS (SELECT DISTINCT artist_id, user_id FROM {{songplays_fact}} f WHERE artist_id IS NOT NULL AND user_id <> ''),
sizes AS (SELECT artist_id, count(*) AS n FROM listens GROUP BY artist_id),
pairs AS (
  SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS common_listeners
  FROM listens a JOIN listens b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL
),
scored AS (
  SELECT p.*, common_listeners / (a.n + b.n - common_listeners) AS similarity
  FROM pairs p JOIN sizes a USING (artist_id) JOIN sizes b ON b.artist_id = similar_artist_id
)
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, common_listeners DESC, similar_artist_id) AS INTEGER) AS rank,
  similar_artist_id, common_listeners, similarity
FROM scored QUALIFY rank <= 10
