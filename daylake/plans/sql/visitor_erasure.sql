-- Rows erased from and kept in each table of the lake when the visitors of the campaign lists are erased.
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
  FROM coded WHERE code IS NOT NULL AND code <> 2010), campaign AS (
  SELECT list_name, line_no,
    CASE WHEN line LIKE '"%' THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
         ELSE NULLIF(regexp_extract(line, '^([^,]*)', 1), '') END AS _c0,
    regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,]*),') AS has_second,
    regexp_extract(line, '^(?:"(?:[^"]|"")*"|[^,]*),(.*)$', 1) AS rest
  FROM campaign_lines WHERE line <> ''),
parsed AS (
  SELECT list_name, line_no, _c0,
    CASE WHEN NOT has_second THEN NULL
         WHEN rest LIKE '"%' THEN replace(regexp_extract(rest, '^"((?:[^"]|"")*)"', 1), '""', '"')
         ELSE NULLIF(regexp_extract(rest, '^([^,]*)', 1), '') END AS _c1
  FROM campaign),
requests AS (
  SELECT DISTINCT translate(trim(_c0, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id
  FROM parsed WHERE trim(_c0, ' ') <> ''),
ids AS (
  SELECT 'page_view' AS "table", track_id AS a, NULL AS b FROM page_view WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT 'product_info', track_id, NULL FROM product_info WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT 'conversion', track_id, NULL FROM conversion WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT 'event_performance', track_id, NULL FROM event_performance WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT 'identity', UUID, "Value" FROM identity),
plain AS (
  SELECT "table", translate(trim(a, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a,
         translate(trim(b, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b FROM ids),
marked AS (
  SELECT "table", x.id IS NOT NULL OR y.id IS NOT NULL AS gone
  FROM plain LEFT JOIN requests x ON a = x.id LEFT JOIN requests y ON b = y.id)
SELECT "table", count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept FROM marked GROUP BY ALL
