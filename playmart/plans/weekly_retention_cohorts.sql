-- Weekly cohorts of listeners and their activity in each later week.
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS active_users
FROM w JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
