-- Daily engagements, visitors and value per ad and event type.
SELECT ad_id, CAST("timestamp" AS DATE) AS "day", event_type, count(*) AS events,
  count(DISTINCT track_id) AS visitors, sum("value") AS value_sum
FROM event_performance WHERE "timestamp" IS NOT NULL GROUP BY ALL
