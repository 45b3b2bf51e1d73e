-- Views and sessions each buyer had before their first order row.
WITH b AS (SELECT track_id, min("timestamp") AS first_order_time FROM conversion
           WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY track_id)
SELECT b.track_id, b.first_order_time, count(p.track_id) AS views_before, count(DISTINCT p.session_id) AS sessions_before
FROM b LEFT JOIN page_view p ON p.track_id = b.track_id AND p."timestamp" < b.first_order_time
GROUP BY b.track_id, b.first_order_time
