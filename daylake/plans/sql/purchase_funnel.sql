-- Visitors by day of first page view, and how many reached product interest, cart and order in that order.
WITH views AS (
  SELECT track_id, min("timestamp") AS t1 FROM page_view WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
interested AS (
  SELECT v.track_id, t1, min(p."timestamp") AS t2
  FROM views v LEFT JOIN product_info p ON p.track_id = v.track_id AND p."timestamp" >= t1 GROUP BY ALL),
carted AS (
  SELECT i.track_id, t1, t2, min(p."timestamp") AS t3
  FROM interested i LEFT JOIN product_info p ON p.track_id = i.track_id AND p."timestamp" >= t2 AND p.interaction_type = 'add_to_cart' GROUP BY ALL),
ordered AS (
  SELECT c.track_id, t1, t2, t3, min(o."timestamp") AS t4
  FROM carted c LEFT JOIN conversion o ON o.track_id = c.track_id AND o."timestamp" >= t3 AND o.r42_order_id IS NOT NULL GROUP BY ALL)
SELECT CAST(t1 AS DATE) AS "day", count(*) AS visitors, count(t2) AS interested, count(t3) AS carted, count(t4) AS ordered FROM ordered GROUP BY ALL
