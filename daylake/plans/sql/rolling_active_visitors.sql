-- Daily, 7-day and 30-day distinct active visitors for every day with traffic.
WITH vd AS (SELECT DISTINCT track_id, CAST("timestamp" AS DATE) AS d FROM page_view
            WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL),
days AS (SELECT DISTINCT d FROM vd)
SELECT days.d AS "day",
  count(DISTINCT vd.track_id) FILTER (WHERE vd.d = days.d) AS dau,
  count(DISTINCT vd.track_id) FILTER (WHERE vd.d > days.d - 7) AS wau,
  count(DISTINCT vd.track_id) AS mau
FROM days JOIN vd ON vd.d <= days.d AND vd.d > days.d - 30 GROUP BY days.d
