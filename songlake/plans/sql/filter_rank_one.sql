-- The newest play of each user identity (NULL time last, 'paid' first on ties).
SELECT userId, firstName, lastName, gender, level, ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY userId, firstName, lastName, gender
    ORDER BY ts DESC NULLS LAST, CASE level WHEN 'paid' THEN 0 WHEN 'free' THEN 1 ELSE 2 END, level NULLS LAST,
             itemInSession DESC NULLS LAST, sessionId NULLS LAST) AS rn
  FROM listen_events WHERE page = 'NextSong'
) WHERE rn = 1
