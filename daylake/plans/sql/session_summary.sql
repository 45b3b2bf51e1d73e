-- One row per session id: span, views, distinct paths, duration in seconds.
SELECT session_id, min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS views,
  count(DISTINCT CASE WHEN url LIKE '%://%' THEN coalesce(NULLIF(regexp_extract(url, '^[^:/?#]*://[^/?#]*([^?#]*)', 1), ''), '/') END) AS distinct_paths,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS duration_seconds
FROM page_view WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY session_id
