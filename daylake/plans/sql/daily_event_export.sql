-- One status row per table for the export of event day 2024-01-15.
SELECT t AS "table", DATE '2024-01-15' AS "day", coalesce(n, 0) AS rows, CASE WHEN n > 0 THEN 'written' ELSE 'empty' END AS status
FROM (VALUES ('product_info'), ('conversion'), ('event_performance'), ('page_view')) v(t)
LEFT JOIN (SELECT "table", count(*) AS n FROM (SELECT 'product_info' AS "table", "timestamp" FROM product_info
UNION ALL
SELECT 'conversion' AS "table", "timestamp" FROM conversion
UNION ALL
SELECT 'event_performance' AS "table", "timestamp" FROM event_performance
UNION ALL
SELECT 'page_view' AS "table", "timestamp" FROM page_view)
           WHERE "timestamp" >= TIMESTAMP '2024-01-15' AND "timestamp" < TIMESTAMP '2024-01-16' GROUP BY 1) c ON c."table" = v.t
