-- Per page, its views and the events whose ref_id is one of them.
WITH pages AS (
  SELECT DISTINCT id, site_number,
    CASE WHEN url LIKE '%://%' THEN coalesce(NULLIF(regexp_extract(url, '^[^:/?#]*://[^/?#]*([^?#]*)', 1), ''), '/') END AS path
  FROM page_view)
SELECT v.site_number, v.path, count(DISTINCT v.id) AS views, count(DISTINCT p.id) AS product_events,
  count(DISTINCT c.r42_order_id) AS orders, count(DISTINCT e.id) AS engagements
FROM pages v LEFT JOIN product_info p ON p.ref_id = v.id LEFT JOIN conversion c ON c.ref_id = v.id LEFT JOIN event_performance e ON e.ref_id = v.id
GROUP BY v.site_number, v.path
