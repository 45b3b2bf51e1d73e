-- Ids stored more than once per table, with the number of distinct copies.
SELECT 'product_info' AS "table", id, count(*) AS copies, count(DISTINCT product_info) AS variants FROM product_info WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'conversion' AS "table", id, count(*) AS copies, count(DISTINCT conversion) AS variants FROM conversion WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'event_performance' AS "table", id, count(*) AS copies, count(DISTINCT event_performance) AS variants FROM event_performance WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'page_view' AS "table", id, count(*) AS copies, count(DISTINCT page_view) AS variants FROM page_view WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
