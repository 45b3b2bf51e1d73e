-- Conformed page_view rows of event day 2024-01-15, as the lake partition holds them.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("ref_id" AS VARCHAR) AS "ref_id",
  CAST("track_id" AS VARCHAR) AS "track_id",
  CAST("timestamp" AS TIMESTAMP) AS "timestamp",
  CAST("data_date" AS TIMESTAMP) AS "data_date",
  CAST("effective_date" AS TIMESTAMP) AS "effective_date",
  CAST("session_id" AS VARCHAR) AS "session_id",
  CAST("event_id" AS VARCHAR) AS "event_id",
  CAST("interaction_type" AS VARCHAR) AS "interaction_type",
  CAST("site_number" AS VARCHAR) AS "site_number",
  CAST("type" AS VARCHAR) AS "type",
  CAST("keywords" AS VARCHAR) AS "keywords",
  CAST("cx_id" AS VARCHAR) AS "cx_id",
  CAST("url" AS VARCHAR) AS "url",
  CAST("site" AS VARCHAR) AS "site",
  CAST("category" AS VARCHAR) AS "category",
  CAST("content" AS VARCHAR) AS "content",
  CAST("sub_category1" AS VARCHAR) AS "sub_category1",
  CAST("sub_category2" AS VARCHAR) AS "sub_category2",
  CAST("language" AS VARCHAR) AS "language",
  CAST("channel" AS VARCHAR) AS "channel",
  CAST("cart_product_lists" AS VARCHAR) AS "cart_product_lists",
  CAST("private_id2" AS VARCHAR) AS "private_id2",
  CAST("utm_source" AS VARCHAR) AS "utm_source",
  CAST("utm_medium" AS VARCHAR) AS "utm_medium",
  CAST("utm_term" AS VARCHAR) AS "utm_term",
  CAST("referrer_url" AS VARCHAR) AS "referrer_url",
  CAST("name" AS VARCHAR) AS "name",
  CAST("utm_campaign" AS VARCHAR) AS "utm_campaign",
  CAST("timestamp" AS DATE) AS partition_date
FROM page_view
WHERE "timestamp" >= TIMESTAMP '2024-01-15 00:00:00' AND "timestamp" < TIMESTAMP '2024-01-15 00:00:00' + INTERVAL 1 DAY
