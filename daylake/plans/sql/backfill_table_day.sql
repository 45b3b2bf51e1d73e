-- Conformed conversion rows of 2024-01-10, as the backfill rewrites that partition.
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
  CAST("r42_product_size" AS VARCHAR) AS "r42_product_size",
  CAST("r42_product_price" AS VARCHAR) AS "r42_product_price",
  CAST("r42_product_status" AS VARCHAR) AS "r42_product_status",
  CAST("r42_product_name" AS VARCHAR) AS "r42_product_name",
  CAST("r42_product_duration" AS VARCHAR) AS "r42_product_duration",
  CAST("r42_product_id" AS VARCHAR) AS "r42_product_id",
  CAST("r42_product_brand" AS VARCHAR) AS "r42_product_brand",
  CAST("r42_product_lists" AS VARCHAR) AS "r42_product_lists",
  CAST("r42_payment_status" AS VARCHAR) AS "r42_payment_status",
  CAST("r42_page_type" AS VARCHAR) AS "r42_page_type",
  CAST("r42_total_price" AS VARCHAR) AS "r42_total_price",
  CAST("r42_order_id" AS VARCHAR) AS "r42_order_id",
  CAST("r42_payment_method_type" AS VARCHAR) AS "r42_payment_method_type",
  CAST("r42_payment_method_brand" AS VARCHAR) AS "r42_payment_method_brand",
  CAST("timestamp" AS DATE) AS partition_date
FROM conversion
WHERE "timestamp" >= TIMESTAMP '2024-01-10 00:00:00' AND "timestamp" < TIMESTAMP '2024-01-10 00:00:00' + INTERVAL 1 DAY
