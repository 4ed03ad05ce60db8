-- Match keys held by two or more distinct song ids.
SELECT match_key, CAST(count(DISTINCT song_id) AS BIGINT) AS song_ids, list_sort(list(DISTINCT song_id)) AS song_id_list
FROM {{song_lookup}} l WHERE match_key IS NOT NULL
GROUP BY match_key HAVING count(DISTINCT song_id) >= 2
