-- Traffic report of every load day (midnight loads only).
SELECT track_id, site, category, utm_source, utm_medium, utm_term, utm_campaign,
       CAST("timestamp" AS DATE) AS Datetimestamp, data_date, count(track_id) AS Trackidcount
FROM page_view
WHERE data_date = date_trunc('day', data_date) AND site IS NOT NULL
GROUP BY ALL
