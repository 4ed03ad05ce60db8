-- The most users listening at one instant of each hour: users are counted at every start of a play and every full hour.
WITH plays AS (
  SELECT DISTINCT userId, ts AS starts, ts + CAST(floor(length) AS BIGINT) * 1000 AS ends
  FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1 AND userId <> ''
),
instants AS (
  SELECT starts AS moment FROM plays
  UNION SELECT unnest(range((starts // 3600000 + 1) * 3600000, ends, 3600000)) FROM plays
),
counts AS (SELECT moment, count(DISTINCT userId) AS listeners FROM instants JOIN plays ON starts <= moment AND moment < ends GROUP BY moment)
SELECT date_trunc('hour', epoch_ms(moment)) AS hour_start, listeners AS peak_listeners, epoch_ms(moment) AS peak_at
FROM counts QUALIFY row_number() OVER (PARTITION BY moment // 3600000 ORDER BY listeners DESC, moment) = 1
