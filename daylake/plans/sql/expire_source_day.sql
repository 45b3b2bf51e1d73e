-- Retention with run date 2024-02-15 (cutoff 2024-01-15): rows removed and kept per table.
SELECT 'product_info' AS "table", count(*) FILTER (WHERE CAST("timestamp" AS DATE) = DATE '2024-01-15') AS expired, count(*) FILTER (WHERE NOT (CAST("timestamp" AS DATE) = DATE '2024-01-15') OR "timestamp" IS NULL) AS kept FROM product_info
UNION ALL
SELECT 'conversion' AS "table", count(*) FILTER (WHERE CAST("timestamp" AS DATE) = DATE '2024-01-15') AS expired, count(*) FILTER (WHERE NOT (CAST("timestamp" AS DATE) = DATE '2024-01-15') OR "timestamp" IS NULL) AS kept FROM conversion
UNION ALL
SELECT 'event_performance' AS "table", count(*) FILTER (WHERE CAST("timestamp" AS DATE) = DATE '2024-01-15') AS expired, count(*) FILTER (WHERE NOT (CAST("timestamp" AS DATE) = DATE '2024-01-15') OR "timestamp" IS NULL) AS kept FROM event_performance
UNION ALL
SELECT 'page_view' AS "table", count(*) FILTER (WHERE CAST("timestamp" AS DATE) = DATE '2024-01-15') AS expired, count(*) FILTER (WHERE NOT (CAST("timestamp" AS DATE) = DATE '2024-01-15') OR "timestamp" IS NULL) AS kept FROM page_view
