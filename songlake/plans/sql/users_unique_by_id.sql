-- Users keyed by id alone: details of the latest play with the documented tie-breaks.
SELECT userId, firstName, lastName, gender, level
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY userId
    ORDER BY ts DESC NULLS LAST, CASE level WHEN 'paid' THEN 0 WHEN 'free' THEN 1 ELSE 2 END, level,
             itemInSession DESC NULLS LAST, lastName ASC NULLS LAST, firstName ASC NULLS LAST, gender ASC NULLS LAST
  ) AS rn
  FROM listen_events WHERE page = 'NextSong'
) WHERE rn = 1
