-- Catalog profile by release year over the songs dimension.
SELECT year, count(DISTINCT song_id) AS songs, count(*) AS records, avg(duration) AS avg_duration
FROM {{songs_dimension}} s GROUP BY year
