-- Artist ids with two or more distinct names.
SELECT artist_id, count(DISTINCT artist_name) AS name_count, list_sort(list(DISTINCT artist_name)) AS names
FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2
