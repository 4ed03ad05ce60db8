-- Requests per status per clock hour, with the share of the hour.
WITH h AS (
  SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, status, count(*) AS requests
  FROM listen_events WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT hour_start, status, requests, requests / sum(requests) OVER (PARTITION BY hour_start) AS share FROM h
