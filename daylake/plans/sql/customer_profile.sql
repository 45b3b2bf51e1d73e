-- One row per customer over all visitor ids whose latest named page view is theirs.
WITH owner AS (
  SELECT track_id, cx_id FROM page_view WHERE track_id IS NOT NULL AND cx_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY "timestamp" DESC, id DESC, cx_id DESC) = 1),
views AS (
  SELECT o.cx_id, count(DISTINCT track_id) AS visitors, count(DISTINCT id) AS page_views, min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM page_view p JOIN owner o USING (track_id) GROUP BY o.cx_id),
clicks AS (
  SELECT cx_id, count(DISTINCT id) AS ad_clicks FROM event_performance JOIN owner USING (track_id) WHERE event_type = 'click' GROUP BY ALL),
first_row AS (
  SELECT r42_order_id, track_id FROM conversion WHERE r42_order_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r42_order_id ORDER BY "timestamp", id, track_id NULLS LAST) = 1),
last_row AS (
  SELECT r42_order_id, r42_payment_status AS status FROM conversion WHERE r42_order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r42_order_id ORDER BY "timestamp" DESC NULLS LAST, id DESC NULLS LAST, r42_payment_status DESC NULLS LAST) = 1),
totals AS (SELECT r42_order_id, max(r42_total_price) AS total FROM conversion GROUP BY ALL),
orders AS (
  SELECT cx_id, count(*) AS orders, sum(total) FILTER (WHERE status = 'paid') AS revenue
  FROM first_row JOIN last_row USING (r42_order_id) JOIN totals USING (r42_order_id) JOIN owner USING (track_id) GROUP BY ALL)
SELECT cx_id, visitors, page_views, first_seen, last_seen, coalesce(ad_clicks, 0) AS ad_clicks, coalesce(orders, 0) AS orders,
  CAST(coalesce(revenue, 0) AS DECIMAL(24, 2)) AS revenue
FROM views LEFT JOIN clicks USING (cx_id) LEFT JOIN orders USING (cx_id)
