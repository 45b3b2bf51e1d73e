-- Campaign lines split into their first two CSV fields.
WITH campaign AS (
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
  FROM campaign)
SELECT list_name, line_no, _c0, _c1 FROM parsed
