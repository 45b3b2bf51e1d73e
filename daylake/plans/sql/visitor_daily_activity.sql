-- Per visitor and day: rows in each event table.
WITH u AS (
  SELECT track_id, CAST("timestamp" AS DATE) AS d, 'pv' AS s FROM page_view WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT track_id, CAST("timestamp" AS DATE), 'pi' FROM product_info WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT track_id, CAST("timestamp" AS DATE), 'cv' FROM conversion WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT track_id, CAST("timestamp" AS DATE), 'ep' FROM event_performance WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT track_id, d AS "day", count(*) FILTER (WHERE s = 'pv') AS page_views, count(*) FILTER (WHERE s = 'pi') AS product_events,
  count(*) FILTER (WHERE s = 'cv') AS conversions, count(*) FILTER (WHERE s = 'ep') AS engagements
FROM u GROUP BY ALL
