-- Visitors with at least one percent of all page views.
SELECT track_id, count(*) AS views, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM page_view) AS share
FROM page_view WHERE track_id IS NOT NULL GROUP BY track_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM page_view)
