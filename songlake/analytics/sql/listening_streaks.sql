-- Longest run of consecutive days with a play, per user.
WITH d AS (SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS day FROM listen_events
           WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''),
g AS (SELECT userId, day, day - CAST(row_number() OVER (PARTITION BY userId ORDER BY day) AS INTEGER) AS grp FROM d),
s AS (SELECT userId, CAST(count(*) AS INTEGER) AS len, min(day) AS start FROM g GROUP BY userId, grp)
SELECT userId, len AS longest_streak, start AS streak_start
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY len DESC, start) AS rn FROM s) WHERE rn = 1
