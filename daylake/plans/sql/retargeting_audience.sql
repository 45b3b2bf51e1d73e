-- Visitors with products left in the cart, and their current cookie at each partner.
WITH lines AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_matches(line, '^\s*$') THEN 'empty'
         WHEN json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT' THEN 'record'
         ELSE 'malformed' END AS status,
    try_strptime(CASE WHEN instr(file_name, '/') > 0 THEN substr(file_name, instr(file_name, '/') + 1, 8) END, '%Y%m%d')::DATE AS feed_day
  FROM feed_lines),
records AS (
  SELECT file_name, line_no, feed_day, line,
    json_extract_string(j, '$.trackId') AS trackId,
    json_extract_string(j, '$.partnerNumber') AS partnerNumber,
    json_extract_string(j, '$.partnerCookie') AS partnerCookie
  FROM (SELECT *, CASE WHEN status = 'record' THEN line END AS j FROM lines) WHERE status = 'record'),
coded AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(partnerNumber, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) AS code
  FROM records),
identity AS (
  SELECT trackId AS UUID, CASE WHEN code = 4242 THEN '42' ELSE partnerNumber END AS "key",
         partnerCookie AS "Value", feed_day AS partition_date, file_name, line_no
  FROM coded WHERE code IS NOT NULL AND code <> 2010),
current AS (
  SELECT UUID, "key", arg_max_null("Value", (partition_date, file_name, line_no)) AS "Value",
    min(partition_date) AS first_seen, max(partition_date) AS last_seen, count(DISTINCT partition_date) AS days_seen
  FROM identity WHERE UUID IS NOT NULL GROUP BY UUID, "key"),
added AS (
  SELECT track_id, r42_product_id AS product, max("timestamp") AS added FROM product_info
  WHERE track_id IS NOT NULL AND r42_product_id IS NOT NULL AND interaction_type = 'add_to_cart' AND "timestamp" IS NOT NULL GROUP BY ALL),
ended AS (
  SELECT track_id, r42_product_id AS product, "timestamp" AS at FROM product_info WHERE interaction_type = 'remove_from_cart'
  UNION ALL SELECT track_id, r42_product_id, "timestamp" FROM conversion),
carts AS (
  SELECT track_id, count(*) AS products, max(added) AS last_added FROM added a
  WHERE NOT EXISTS (SELECT 1 FROM ended e WHERE e.track_id = a.track_id AND e.product = a.product AND e.at >= a.added) GROUP BY ALL)
SELECT track_id, "key", "Value" AS cookie, products, last_added FROM carts JOIN current ON UUID = track_id WHERE "Value" IS NOT NULL
