-- Level validity intervals: maximal runs of consecutive plays on one level.
WITH p AS (SELECT userId, ts, level FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
o AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, level) AS pos,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev
  FROM p
),
s AS (SELECT *, sum(CASE WHEN prev IS DISTINCT FROM level THEN 1 ELSE 0 END) OVER (PARTITION BY userId ORDER BY pos) AS run FROM o),
r AS (SELECT userId, run, any_value(level) AS level, min(ts) AS vf, count(*) AS plays FROM s GROUP BY userId, run)
SELECT userId, level, epoch_ms(vf) AS valid_from,
  epoch_ms(lead(vf) OVER (PARTITION BY userId ORDER BY run)) AS valid_to, plays,
  lead(vf) OVER (PARTITION BY userId ORDER BY run) IS NULL AS is_current
FROM r
