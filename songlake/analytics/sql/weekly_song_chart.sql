-- The hundred most played songs of each week, with their places in earlier charts.
WITH weeks AS (
  SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM {{songplays_fact}} f WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM weeks QUALIFY rank <= 100
)
SELECT c.week_start, c.rank, c.song_id, s.title, c.plays, c.listeners,
  (SELECT p.rank FROM chart p WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS previous_rank,
  (SELECT min(p.rank) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS peak_rank,
  (SELECT CAST(count(*) AS INTEGER) FROM chart p WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c LEFT JOIN {{songs_unique_by_id}} s ON c.song_id = s.song_id
