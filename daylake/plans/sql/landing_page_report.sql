-- Sessions per site and landing path (first view by time, then id; remaining ties by site and path).
WITH v AS (SELECT session_id, "timestamp", id, site_number, CASE WHEN url LIKE '%://%' THEN coalesce(NULLIF(regexp_extract(url, '^[^:/?#]*://[^/?#]*([^?#]*)', 1), ''), '/') END AS path FROM page_view
           WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY "timestamp", id, site_number NULLS FIRST, path NULLS FIRST) AS rn FROM v)
SELECT site_number, path AS landing_path, count(*) AS sessions FROM f WHERE rn = 1 GROUP BY ALL
