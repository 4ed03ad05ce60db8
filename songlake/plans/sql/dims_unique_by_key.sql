-- Keys of the one-row-per-id users, songs and artists tables.
SELECT 'users' AS table_name, userId AS key FROM {{users_unique_by_id}} u
UNION ALL SELECT 'songs', song_id FROM {{songs_unique_by_id}} s
UNION ALL SELECT 'artists', artist_id FROM {{artists_unique_by_id}} a
