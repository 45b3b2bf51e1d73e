-- Traffic report of load day 2024-01-17: midnight loads with a site.
SELECT track_id, site, category, utm_source, utm_medium, utm_term, utm_campaign,
       CAST("timestamp" AS DATE) AS Datetimestamp, data_date, count(track_id) AS Trackidcount
FROM page_view
WHERE data_date = TIMESTAMP '2024-01-17 00:00:00' AND site IS NOT NULL
GROUP BY ALL
