-- Spellings of each site's name with a case- and space-insensitive form.
WITH n AS (SELECT site_number, site, count(*) AS views FROM page_view WHERE site IS NOT NULL GROUP BY ALL)
SELECT site_number, site, lower(regexp_replace(site, '^\s+|\s+$', '', 'g')) AS canonical, views,
  count(*) OVER (PARTITION BY site_number) AS variants
FROM n
