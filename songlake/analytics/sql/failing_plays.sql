-- Plays that break a validation rule, with the names of the rules in rule order.
WITH r AS (
  SELECT *, list_concat(list_concat(list_concat(
      CASE WHEN ts IS NULL THEN ['null_ts'] ELSE [] END,
      CASE WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN ['play_without_song'] ELSE [] END),
    list_concat(
      CASE WHEN userId IS NULL OR userId = '' THEN ['play_without_user'] ELSE [] END,
      CASE WHEN length <= 0 THEN ['nonpositive_length'] ELSE [] END)),
      CASE WHEN ts < 946684800000 OR ts > 4102444800000 THEN ['ts_out_of_range'] ELSE [] END) AS failed_rules
  FROM listen_events WHERE page = 'NextSong'
)
SELECT * FROM r WHERE len(failed_rules) > 0
