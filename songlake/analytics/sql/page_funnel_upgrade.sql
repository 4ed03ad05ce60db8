-- Upgrade and downgrade funnels: openers of the page, and submitters at or after it.
WITH u AS (
  SELECT userId,
    min(ts) FILTER (WHERE page = 'Upgrade') AS u1, max(ts) FILTER (WHERE page = 'Submit Upgrade') AS u2,
    min(ts) FILTER (WHERE page = 'Downgrade') AS d1, max(ts) FILTER (WHERE page = 'Submit Downgrade') AS d2
  FROM listen_events WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> '' GROUP BY userId
)
SELECT 'upgrade' AS funnel, CAST(1 AS INTEGER) AS step, 'Upgrade' AS page, count(u1) AS users FROM u
UNION ALL SELECT 'upgrade', 2, 'Submit Upgrade', count(*) FILTER (WHERE u2 >= u1) FROM u
UNION ALL SELECT 'downgrade', 1, 'Downgrade', count(d1) FROM u
UNION ALL SELECT 'downgrade', 2, 'Submit Downgrade', count(*) FILTER (WHERE d2 >= d1) FROM u
