-- Visitor sessions split at gaps of more than 30 minutes.
WITH v AS (SELECT track_id, "timestamp" AS ts FROM page_view WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY track_id ORDER BY ts) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY track_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT track_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views FROM s GROUP BY track_id, n
