-- Artists keyed by id alone: the most complete spelling, ties to the smaller values.
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY artist_id
    ORDER BY (CASE WHEN artist_name IS NULL OR NOT regexp_matches(artist_name, '\S') THEN 1 ELSE 0 END
            + CASE WHEN artist_location IS NULL OR NOT regexp_matches(artist_location, '\S') THEN 1 ELSE 0 END
            + CASE WHEN artist_latitude IS NULL THEN 1 ELSE 0 END
            + CASE WHEN artist_longitude IS NULL THEN 1 ELSE 0 END),
      artist_name ASC NULLS LAST, artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
      artist_longitude ASC NULLS LAST
  ) AS rn
  FROM {{artists_dimension}} a WHERE artist_id IS NOT NULL
) WHERE rn = 1
