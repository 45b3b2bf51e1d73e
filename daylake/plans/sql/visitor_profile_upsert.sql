-- Per visitor: first/last view, distinct view ids, active days, last load.
SELECT track_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(DISTINCT id) AS views,
  count(DISTINCT CAST("timestamp" AS DATE)) AS days_active, max(data_date) AS last_load
FROM page_view WHERE track_id IS NOT NULL GROUP BY track_id
