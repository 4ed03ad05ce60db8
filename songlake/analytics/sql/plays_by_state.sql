-- Plays and listeners per state code after the last comma of the location.
WITH p AS (
  SELECT userId, list_distinct(string_split(trim(string_split(location, ',')[-1]), '-')) AS codes
  FROM listen_events WHERE page = 'NextSong' AND location IS NOT NULL AND contains(location, ',')
)
SELECT state, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT userId, unnest(codes) AS state FROM p) GROUP BY state
