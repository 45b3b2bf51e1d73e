-- Daily views, visitors and sessions per UTM source, medium and campaign.
SELECT CAST("timestamp" AS DATE) AS "day", utm_source, utm_medium, utm_campaign, count(*) AS views,
  count(DISTINCT track_id) AS visitors, count(DISTINCT session_id) AS sessions
FROM page_view WHERE "timestamp" IS NOT NULL GROUP BY ALL
