-- Views and visitors per site and lower-cased referring host.
SELECT site_number,
  CASE WHEN referrer_url LIKE '%://%' THEN lower(regexp_extract(referrer_url, '://([^/?#:]*)', 1)) END AS referrer_host,
  count(*) AS views, count(DISTINCT track_id) AS visitors
FROM page_view GROUP BY ALL
