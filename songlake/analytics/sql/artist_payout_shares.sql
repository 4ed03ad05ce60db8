-- Monthly income shares of artists, by all paid plays and by each listener's own plays.
WITH plays AS (
  SELECT DISTINCT year, month, start_time, user_id, session_id, artist_id FROM {{songplays_fact}} f
  WHERE level = 'paid' AND artist_id IS NOT NULL AND start_time IS NOT NULL AND user_id <> ''
),
months AS (SELECT year, month, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM plays GROUP BY ALL),
users AS (SELECT year, month, user_id, count(*) AS plays FROM plays GROUP BY ALL)
SELECT p.year, p.month, p.artist_id, count(*) AS plays, count(DISTINCT p.user_id) AS listeners,
  count(*) / any_value(m.plays) AS pooled_share, sum(1 / u.plays) / any_value(m.listeners) AS listener_share
FROM plays p JOIN months m USING (year, month) JOIN users u USING (year, month, user_id)
GROUP BY p.year, p.month, p.artist_id
