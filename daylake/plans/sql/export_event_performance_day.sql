-- Conformed event_performance rows of event day 2024-01-15, as the lake partition holds them.
SELECT
  CAST("id" AS VARCHAR) AS "id",
  CAST("ref_id" AS VARCHAR) AS "ref_id",
  CAST("track_id" AS VARCHAR) AS "track_id",
  CAST("timestamp" AS TIMESTAMP) AS "timestamp",
  CAST("data_date" AS TIMESTAMP) AS "data_date",
  CAST("effective_date" AS TIMESTAMP) AS "effective_date",
  CAST("session_id" AS VARCHAR) AS "session_id",
  CAST("site_id" AS VARCHAR) AS "site_id",
  CAST("engagement_type" AS VARCHAR) AS "engagement_type",
  CAST("event_type" AS VARCHAR) AS "event_type",
  CAST("ad_id" AS VARCHAR) AS "ad_id",
  CAST("line_item_id" AS VARCHAR) AS "line_item_id",
  CAST("au_id" AS VARCHAR) AS "au_id",
  CAST("creative_id" AS VARCHAR) AS "creative_id",
  CAST("content_name" AS VARCHAR) AS "content_name",
  CAST("content_ids" AS VARCHAR) AS "content_ids",
  CAST("content_category" AS VARCHAR) AS "content_category",
  CAST("partner_name" AS VARCHAR) AS "partner_name",
  CAST("content_subcategory2" AS VARCHAR) AS "content_subcategory2",
  CAST("action" AS VARCHAR) AS "action",
  CAST("currency" AS VARCHAR) AS "currency",
  CAST("content_subcategory" AS VARCHAR) AS "content_subcategory",
  CAST("order_id" AS VARCHAR) AS "order_id",
  CAST("value" AS VARCHAR) AS "value",
  CAST("bucket_size" AS VARCHAR) AS "bucket_size",
  CAST("timestamp" AS DATE) AS partition_date
FROM event_performance
WHERE "timestamp" >= TIMESTAMP '2024-01-15 00:00:00' AND "timestamp" < TIMESTAMP '2024-01-15 00:00:00' + INTERVAL 1 DAY
