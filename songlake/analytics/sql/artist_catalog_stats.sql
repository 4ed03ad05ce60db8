-- Per-artist summary of the one-row-per-song table.
SELECT artist_id, count(*) AS songs, avg(duration) AS avg_duration,
       min(CASE WHEN year > 0 THEN year END) AS first_year, max(CASE WHEN year > 0 THEN year END) AS last_year
FROM {{songs_unique_by_id}} s WHERE artist_id IS NOT NULL GROUP BY artist_id
