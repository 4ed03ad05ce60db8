-- Daily plays, plays whose key the catalog holds, and their share.
WITH keys AS (SELECT DISTINCT match_key FROM {{song_lookup}} l WHERE match_key IS NOT NULL),
p AS (SELECT s.start_time, s.match_key IN (SELECT match_key FROM keys) AS matched FROM {{staged_plays}} s WHERE s.start_time IS NOT NULL)
SELECT CAST(start_time AS DATE) AS day, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched,
  count(*) FILTER (WHERE matched) / count(*) AS match_rate
FROM p GROUP BY 1
