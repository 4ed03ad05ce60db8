-- Rows of the log that arrived more than once, with their number of copies.
SELECT *, count(*) AS copies FROM listen_events GROUP BY ALL HAVING count(*) >= 2
