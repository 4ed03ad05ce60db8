-- Plays and listeners per weekday and hour: the fact joined to the unique time dimension.
SELECT t.weekday, t.hour, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM {{songplays_fact}} f JOIN {{time_unique}} t ON f.start_time = t.time_stamp
GROUP BY t.weekday, t.hour
