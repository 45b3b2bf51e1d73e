-- Headline numbers per day across the four event tables.
WITH orders AS (
  SELECT r42_order_id, max(r42_total_price) AS total, count(DISTINCT r42_product_id) AS lines, min("timestamp") AS order_time,
    any_value(status) FILTER (WHERE rl = 1) AS status, any_value("timestamp") FILTER (WHERE rl = 1) AS status_time,
    any_value(site_number) FILTER (WHERE rf = 1 AND "timestamp" IS NOT NULL) AS site_number,
    any_value(track_id) FILTER (WHERE rf = 1 AND "timestamp" IS NOT NULL) AS track_id
  FROM (SELECT *, r42_payment_status AS status,
          row_number() OVER (PARTITION BY r42_order_id ORDER BY "timestamp" IS NOT NULL DESC, "timestamp" DESC, id DESC, r42_payment_status DESC NULLS LAST) AS rl,
          row_number() OVER (PARTITION BY r42_order_id ORDER BY "timestamp" IS NULL, "timestamp", id, site_number NULLS FIRST, track_id NULLS FIRST) AS rf
        FROM conversion WHERE r42_order_id IS NOT NULL)
  GROUP BY r42_order_id),
d AS (SELECT CAST("timestamp" AS DATE) AS "day" FROM page_view WHERE "timestamp" IS NOT NULL
      UNION SELECT CAST("timestamp" AS DATE) FROM product_info WHERE "timestamp" IS NOT NULL
      UNION SELECT CAST("timestamp" AS DATE) FROM conversion WHERE "timestamp" IS NOT NULL
      UNION SELECT CAST("timestamp" AS DATE) FROM event_performance WHERE "timestamp" IS NOT NULL),
pv AS (SELECT CAST("timestamp" AS DATE) AS "day", count(*) AS page_views, count(DISTINCT track_id) AS visitors
       FROM page_view WHERE "timestamp" IS NOT NULL GROUP BY 1),
pi AS (SELECT CAST("timestamp" AS DATE) AS "day", count(*) AS product_events FROM product_info WHERE "timestamp" IS NOT NULL GROUP BY 1),
od AS (SELECT CAST(order_time AS DATE) AS "day", count(*) AS orders FROM orders WHERE order_time IS NOT NULL GROUP BY 1),
ep AS (SELECT CAST("timestamp" AS DATE) AS "day", count(*) AS engagements FROM event_performance WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT d."day", coalesce(page_views, 0) AS page_views, coalesce(visitors, 0) AS visitors,
  coalesce(product_events, 0) AS product_events, coalesce(orders, 0) AS orders, coalesce(engagements, 0) AS engagements
FROM d LEFT JOIN pv USING ("day") LEFT JOIN pi USING ("day") LEFT JOIN od USING ("day") LEFT JOIN ep USING ("day")
