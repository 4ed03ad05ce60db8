-- Sessions that reach the Upgrade page and then submit it, by level at entry.
WITH e AS (SELECT userId, sessionId, ts, itemInSession, level, page FROM listen_events WHERE ts IS NOT NULL AND userId <> ''),
o AS (
  SELECT *, row_number() OVER (PARTITION BY userId, sessionId
                               ORDER BY ts, itemInSession NULLS LAST, level DESC NULLS LAST) AS rn FROM e
),
u AS (SELECT userId, sessionId, min(ts) AS at FROM e WHERE page = 'Upgrade' GROUP BY ALL),
s AS (
  SELECT DISTINCT e.userId, e.sessionId FROM e JOIN u
    ON e.userId = u.userId AND e.sessionId IS NOT DISTINCT FROM u.sessionId AND e.page = 'Submit Upgrade' AND e.ts >= u.at
)
SELECT o.level, count(*) AS sessions, count(u.userId) AS upgrade_sessions, count(s.userId) AS submit_sessions,
  count(u.userId) / count(*) AS upgrade_rate, count(s.userId) / nullif(count(u.userId), 0) AS submit_rate
FROM o
LEFT JOIN u ON o.userId = u.userId AND o.sessionId IS NOT DISTINCT FROM u.sessionId
LEFT JOIN s ON o.userId = s.userId AND o.sessionId IS NOT DISTINCT FROM s.sessionId
WHERE rn = 1 GROUP BY o.level
