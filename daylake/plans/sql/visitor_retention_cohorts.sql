-- Weekly cohorts by first-view week and active cohort visitors per later week.
WITH w AS (SELECT DISTINCT track_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM page_view
           WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT track_id, min(week) AS cohort_week FROM w GROUP BY track_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, any_value(s.cohort_size) AS cohort_size,
  count(*) AS active
FROM w JOIN c USING (track_id) JOIN s USING (cohort_week) GROUP BY 1, 2
