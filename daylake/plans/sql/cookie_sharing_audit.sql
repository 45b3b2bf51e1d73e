-- Cookie values linked to at least two distinct UUIDs under one key.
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
  FROM coded WHERE code IS NOT NULL AND code <> 2010)
SELECT "key", "Value", count(DISTINCT UUID) AS uuids, count(*) AS links
FROM identity WHERE "Value" IS NOT NULL GROUP BY "key", "Value" HAVING count(DISTINCT UUID) >= 2
