-- Orders credited to the visitor's first tagged page view at or before the order time.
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
o AS (SELECT r42_order_id, track_id, order_time FROM orders WHERE order_time IS NOT NULL AND track_id IS NOT NULL),
t AS (SELECT r42_order_id, struct_pack(touch_time := ts, s := utm_source, m := utm_medium, c := utm_campaign) AS t FROM (
        SELECT o.r42_order_id, p."timestamp" AS ts, p.utm_source, p.utm_medium, p.utm_campaign,
          row_number() OVER (PARTITION BY o.r42_order_id ORDER BY p."timestamp" , p.id , p.utm_source  NULLS FIRST,
                             p.utm_medium  NULLS FIRST, p.utm_campaign  NULLS FIRST) AS rn
        FROM o JOIN page_view p ON p.track_id = o.track_id
          AND p.utm_source IS NOT NULL AND p."timestamp" IS NOT NULL AND p."timestamp" <= o.order_time) WHERE rn = 1)
SELECT o.r42_order_id, o.track_id, o.order_time, t.t.touch_time AS touch_time, t.t.s AS utm_source, t.t.m AS utm_medium,
  t.t.c AS utm_campaign
FROM o LEFT JOIN t USING (r42_order_id)
