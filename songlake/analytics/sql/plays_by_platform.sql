-- Plays and listeners per device platform.
SELECT CASE WHEN userAgent IS NULL THEN 'Unknown' WHEN contains(userAgent, 'iPhone') THEN 'iPhone'
            WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform,
  count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
