-- Orders, paid orders and paid revenue per first-row site and order day.
WITH orders AS (
  SELECT r42_order_id, max(r42_total_price) AS total, count(DISTINCT r42_product_id) AS lines, min("timestamp") AS order_time,
    any_value(status) FILTER (WHERE rl = 1) AS status, any_value("timestamp") FILTER (WHERE rl = 1) AS status_time,
    any_value(site_number) FILTER (WHERE rf = 1 AND "timestamp" IS NOT NULL) AS site_number,
    any_value(track_id) FILTER (WHERE rf = 1 AND "timestamp" IS NOT NULL) AS track_id
  FROM (SELECT *, r42_payment_status AS status,
          row_number() OVER (PARTITION BY r42_order_id ORDER BY "timestamp" IS NOT NULL DESC, "timestamp" DESC, id DESC, r42_payment_status DESC NULLS LAST) AS rl,
          row_number() OVER (PARTITION BY r42_order_id ORDER BY "timestamp" IS NULL, "timestamp", id, site_number NULLS FIRST, track_id NULLS FIRST) AS rf
        FROM conversion WHERE r42_order_id IS NOT NULL)
  GROUP BY r42_order_id)
SELECT site_number, CAST(order_time AS DATE) AS "day", count(*) AS orders,
  count(*) FILTER (WHERE status = 'paid') AS paid_orders,
  CAST(coalesce(sum(total) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(24, 2)) AS revenue
FROM orders WHERE order_time IS NOT NULL GROUP BY ALL
