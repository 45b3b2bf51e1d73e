-- Ad purchase engagements matched to orders.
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
a AS (SELECT order_id, count(*) AS engagements, count(DISTINCT ad_id) AS ad_ids FROM event_performance
      WHERE event_type = 'purchase' AND order_id IS NOT NULL GROUP BY order_id)
SELECT a.order_id, engagements, ad_ids, o.r42_order_id IS NOT NULL AS in_conversion, o.total AS order_total
FROM a LEFT JOIN orders o ON o.r42_order_id = a.order_id
