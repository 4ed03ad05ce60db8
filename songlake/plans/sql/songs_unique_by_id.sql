-- Songs keyed by id alone: the most complete record, ties to the smaller values.
SELECT song_id, title, artist_id, year, duration
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY song_id
    ORDER BY (CASE WHEN title IS NULL OR NOT regexp_matches(title, '\S') THEN 1 ELSE 0 END
            + CASE WHEN artist_id IS NULL OR NOT regexp_matches(artist_id, '\S') THEN 1 ELSE 0 END
            + CASE WHEN year IS NULL OR year = 0 THEN 1 ELSE 0 END
            + CASE WHEN duration IS NULL THEN 1 ELSE 0 END),
      title ASC NULLS LAST, artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST
  ) AS rn
  FROM {{songs_dimension}} s WHERE song_id IS NOT NULL
) WHERE rn = 1
