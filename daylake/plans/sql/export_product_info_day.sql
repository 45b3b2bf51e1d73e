-- Conformed product_info rows of event day 2024-01-15, as the lake partition holds them.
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
  CAST("r42_product_brand" AS VARCHAR) AS "r42_product_brand",
  CAST("r42_product_name" AS VARCHAR) AS "r42_product_name",
  CAST("r42_price_option" AS VARCHAR) AS "r42_price_option",
  CAST("user_agent" AS VARCHAR) AS "user_agent",
  CAST("url" AS VARCHAR) AS "url",
  CAST("r42_price" AS VARCHAR) AS "r42_price",
  CAST("r42_product_size" AS VARCHAR) AS "r42_product_size",
  CAST("r42_product_id" AS VARCHAR) AS "r42_product_id",
  CAST("r42_product_colour" AS VARCHAR) AS "r42_product_colour",
  CAST("timestamp" AS DATE) AS partition_date
FROM product_info
WHERE "timestamp" >= TIMESTAMP '2024-01-15 00:00:00' AND "timestamp" < TIMESTAMP '2024-01-15 00:00:00' + INTERVAL 1 DAY
