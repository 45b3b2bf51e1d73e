-- Each visitor's rows of the four tables numbered by (time, table, id).
WITH u AS (
  SELECT track_id, "timestamp" AS ts, 'page_view' AS source, id FROM page_view WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT track_id, "timestamp", 'product_info', id FROM product_info WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT track_id, "timestamp", 'conversion', id FROM conversion WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL SELECT track_id, "timestamp", 'event_performance', id FROM event_performance WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY ts, source, id) AS seq, ts, source, id FROM u
