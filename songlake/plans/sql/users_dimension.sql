-- Users dimension: one row per identity among plays, level of its latest play ('paid' on ties).
SELECT userId, firstName, lastName, gender, level
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY userId, firstName, lastName, gender
    ORDER BY ts DESC NULLS LAST, CASE level WHEN 'paid' THEN 0 WHEN 'free' THEN 1 ELSE 2 END, level
  ) AS rn
  FROM listen_events WHERE page = 'NextSong'
) WHERE rn = 1
