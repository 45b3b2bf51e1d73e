-- Page views of 2024-01-15 appended twice: one partition holding two copies.
SELECT DATE '2024-01-15' AS partition_date, 2 * count(*) AS rows FROM page_view
WHERE "timestamp" >= TIMESTAMP '2024-01-15' AND "timestamp" < TIMESTAMP '2024-01-16'
HAVING count(*) > 0
