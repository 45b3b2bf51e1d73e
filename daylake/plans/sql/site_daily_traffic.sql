-- Daily views, distinct visitors and sessions per site.
SELECT site_number, CAST("timestamp" AS DATE) AS "day", count(*) AS views,
  count(DISTINCT track_id) AS visitors, count(DISTINCT session_id) AS sessions
FROM page_view WHERE "timestamp" IS NOT NULL GROUP BY ALL
