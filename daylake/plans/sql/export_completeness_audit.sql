-- Rows per table and event day, and those loaded after the two-day-lag export ran.
SELECT "table", CAST("timestamp" AS DATE) AS "day", count(*) AS rows,
  count(*) FILTER (WHERE data_date <= CAST(CAST("timestamp" AS DATE) + 2 AS TIMESTAMP)) AS exported,
  count(*) FILTER (WHERE NOT (data_date <= CAST(CAST("timestamp" AS DATE) + 2 AS TIMESTAMP))) AS missed
FROM (SELECT 'product_info' AS "table", * FROM (SELECT id, "timestamp", data_date FROM product_info)
  UNION ALL SELECT 'conversion', id, "timestamp", data_date FROM conversion
  UNION ALL SELECT 'event_performance', id, "timestamp", data_date FROM event_performance
  UNION ALL SELECT 'page_view', id, "timestamp", data_date FROM page_view) WHERE "timestamp" IS NOT NULL GROUP BY ALL
