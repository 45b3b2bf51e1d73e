-- Rows per table and event date, as the full export writes them.
SELECT "table", CAST("timestamp" AS DATE) AS partition_date, count(*) AS rows
FROM (SELECT 'product_info' AS "table", "timestamp" FROM product_info
UNION ALL
SELECT 'conversion' AS "table", "timestamp" FROM conversion
UNION ALL
SELECT 'event_performance' AS "table", "timestamp" FROM event_performance
UNION ALL
SELECT 'page_view' AS "table", "timestamp" FROM page_view) WHERE "timestamp" IS NOT NULL GROUP BY ALL
