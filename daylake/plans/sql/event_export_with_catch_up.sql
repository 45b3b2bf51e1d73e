-- Rows per table and event day stored by the day's own export run, and those added by later runs.
SELECT "table", "day" AS partition_date, count(*) FILTER (WHERE run = "day" + 2) AS on_time,
  count(*) FILTER (WHERE run > "day" + 2) AS late, max(run) AS last_run
FROM (SELECT "table", CAST("timestamp" AS DATE) AS "day",
        greatest(CAST("timestamp" AS DATE) + 2, CAST(data_date + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS DATE)) AS run
  FROM (SELECT 'product_info' AS "table", "timestamp", data_date FROM product_info
    UNION ALL SELECT 'conversion', "timestamp", data_date FROM conversion
    UNION ALL SELECT 'event_performance', "timestamp", data_date FROM event_performance
    UNION ALL SELECT 'page_view', "timestamp", data_date FROM page_view) WHERE "timestamp" IS NOT NULL) GROUP BY ALL
