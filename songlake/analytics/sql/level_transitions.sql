-- Level changes per month of the later run's start.
WITH h AS ({{users_level_history}}),
n AS (SELECT userId, level, valid_from, lag(level) OVER (PARTITION BY userId ORDER BY valid_from, level) AS from_level FROM h)
SELECT CAST(year(valid_from) AS INTEGER) AS year, CAST(month(valid_from) AS INTEGER) AS month, from_level, level AS to_level,
  count(*) AS transitions
FROM n WHERE from_level IS NOT NULL GROUP BY ALL
