-- Share of (site, session) pairs with one distinct view id.
WITH p AS (SELECT site_number, session_id, count(DISTINCT id) AS n FROM page_view
           WHERE session_id IS NOT NULL AND site_number IS NOT NULL GROUP BY ALL)
SELECT site_number, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces,
  CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / count(*) AS bounce_rate
FROM p GROUP BY site_number
