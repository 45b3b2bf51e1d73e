-- Rows per table by whole days between event date and load date.
SELECT "table", CAST(CAST(data_date AS DATE) - CAST("timestamp" AS DATE) AS INTEGER) AS lag_days, count(*) AS rows
FROM (SELECT 'product_info' AS "table", * FROM (SELECT id, "timestamp", data_date FROM product_info)
  UNION ALL SELECT 'conversion', id, "timestamp", data_date FROM conversion
  UNION ALL SELECT 'event_performance', id, "timestamp", data_date FROM event_performance
  UNION ALL SELECT 'page_view', id, "timestamp", data_date FROM page_view) WHERE "timestamp" IS NOT NULL GROUP BY ALL
