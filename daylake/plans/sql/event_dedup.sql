-- One page view per id: the first-loaded copy (then smallest event id; remaining ties by the other columns).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY data_date NULLS FIRST, event_id NULLS FIRST, "ref_id" NULLS FIRST, "track_id" NULLS FIRST, "timestamp" NULLS FIRST, "effective_date" NULLS FIRST, "session_id" NULLS FIRST, "interaction_type" NULLS FIRST, "site_number" NULLS FIRST, "type" NULLS FIRST, "keywords" NULLS FIRST, "cx_id" NULLS FIRST, "url" NULLS FIRST, "site" NULLS FIRST, "category" NULLS FIRST, "content" NULLS FIRST, "sub_category1" NULLS FIRST, "sub_category2" NULLS FIRST, "language" NULLS FIRST, "channel" NULLS FIRST, "cart_product_lists" NULLS FIRST, "private_id2" NULLS FIRST, "utm_source" NULLS FIRST, "utm_medium" NULLS FIRST, "utm_term" NULLS FIRST, "referrer_url" NULLS FIRST, "name" NULLS FIRST, "utm_campaign" NULLS FIRST) AS rn FROM page_view WHERE id IS NOT NULL)
WHERE rn = 1
