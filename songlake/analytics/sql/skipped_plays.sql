-- Plays judged (a next action in the session exists) and skipped (it comes before the play ends).
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL),
o AS (
  SELECT userId, page, ts, length, lead(ts) OVER (
    PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS LAST, page NULLS LAST, level NULLS LAST,
    song NULLS LAST, length NULLS LAST) AS nts
  FROM r
)
SELECT userId, count(*) AS judged, count(*) FILTER (WHERE nts < ts + 1000 * length) AS skipped,
  count(*) FILTER (WHERE nts < ts + 1000 * length) / count(*) AS skip_rate
FROM o WHERE page = 'NextSong' AND length IS NOT NULL AND nts IS NOT NULL GROUP BY userId
