-- Campaign entries of visitors that have self-link identity rows (row product counted per visitor).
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
v AS (SELECT DISTINCT track_id FROM page_view WHERE track_id IS NOT NULL)
SELECT count(*) AS matched_rows, count(DISTINCT v.track_id) AS matched_visitors
FROM v JOIN identity i ON v.track_id = i.UUID AND v.track_id = i."Value"
JOIN parsed c ON c._c0 = v.track_id
