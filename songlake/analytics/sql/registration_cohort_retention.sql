-- Active users per registration cohort and months since registration.
WITH r AS (SELECT * FROM listen_events WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''),
users AS (
  SELECT userId, CAST(date_trunc('month', CAST(epoch_ms(CAST(min(registration) AS BIGINT)) AS DATE)) AS DATE) AS cohort_month
  FROM r GROUP BY userId HAVING min(registration) IS NOT NULL
),
act AS (SELECT DISTINCT userId, CAST(date_trunc('month', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS am FROM r),
j AS (
  SELECT u.cohort_month, CAST((year(am) - year(u.cohort_month)) * 12 + month(am) - month(u.cohort_month) AS INTEGER) AS months_since, a.userId
  FROM act a JOIN users u USING (userId)
),
cells AS (SELECT cohort_month, months_since, count(DISTINCT userId) AS active_users FROM j WHERE months_since >= 0 GROUP BY 1, 2),
coh AS (SELECT cohort_month, count(*) AS cohort_users FROM users GROUP BY 1)
SELECT cohort_month, months_since, active_users, cohort_users, active_users / cohort_users AS retention
FROM cells JOIN coh USING (cohort_month)
