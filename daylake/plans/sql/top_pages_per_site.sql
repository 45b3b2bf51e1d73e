-- Ten most viewed paths per site and day.
WITH v AS (
  SELECT site_number, CAST("timestamp" AS DATE) AS "day", CASE WHEN url LIKE '%://%' THEN coalesce(NULLIF(regexp_extract(url, '^[^:/?#]*://[^/?#]*([^?#]*)', 1), ''), '/') END AS path, count(*) AS views
  FROM page_view WHERE "timestamp" IS NOT NULL AND site_number IS NOT NULL AND url IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY site_number, "day" ORDER BY views DESC, path) AS rank FROM v)
SELECT site_number, "day", CAST(rank AS INTEGER) AS rank, path, views FROM r WHERE rank <= 10
