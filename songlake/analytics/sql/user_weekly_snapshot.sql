-- Every listener's weeks, quiet ones included: each week looks back at all plays up to its end.
WITH plays AS (
  SELECT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week, ts, level
  FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '')
),
weeks AS (
  SELECT userId, CAST(unnest(generate_series(min(week), (SELECT max(week) FROM plays), INTERVAL 7 DAYS)) AS DATE) AS week_start
  FROM plays GROUP BY userId
),
past AS (
  SELECT w.userId, week_start, count(*) FILTER (week = week_start) AS plays, count(*) FILTER (week > week_start - 28) AS plays_4_weeks,
    count(*) AS total_plays, max({'ts': ts, 'paid': level = 'paid', 'level': level}).level AS level,
    CAST((week_start - max(week)) // 7 AS INTEGER) AS weeks_idle, min(week) AS first_week, count(*) FILTER (week = week_start - 7) AS plays_before
  FROM weeks w JOIN plays p ON p.userId = w.userId AND week <= week_start GROUP BY w.userId, week_start
)
SELECT userId, week_start, plays, plays_4_weeks, total_plays, level, weeks_idle,
  CASE WHEN week_start = first_week THEN 'new' WHEN plays = 0 THEN 'idle' WHEN plays_before > 0 THEN 'kept' ELSE 'returned' END AS status
FROM past
