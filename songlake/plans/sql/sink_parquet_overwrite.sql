-- The artists table as read back after it replaced an earlier write.
SELECT * FROM {{artists_dimension}} a
