-- Song ids with several distinct versions and the fields that differ (NULL is a value).
WITH v AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL),
n AS (
  SELECT song_id, count(*) AS versions,
    count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_title,
    count(DISTINCT artist_id) + max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) AS n_artist,
    count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS n_year,
    count(DISTINCT duration) + max(CASE WHEN duration IS NULL THEN 1 ELSE 0 END) AS n_duration
  FROM v GROUP BY song_id
)
SELECT song_id, versions,
  list_concat(list_concat(CASE WHEN n_title >= 2 THEN ['title'] ELSE [] END, CASE WHEN n_artist >= 2 THEN ['artist_id'] ELSE [] END),
              list_concat(CASE WHEN n_year >= 2 THEN ['year'] ELSE [] END, CASE WHEN n_duration >= 2 THEN ['duration'] ELSE [] END)) AS fields
FROM n WHERE versions >= 2
