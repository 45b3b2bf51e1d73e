-- Latest brand, name and price of every product (latest by time, then id; remaining ties by brand, name, price).
SELECT r42_product_id, r42_product_brand, r42_product_name, r42_price, "timestamp" AS last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY r42_product_id ORDER BY "timestamp" IS NOT NULL DESC, "timestamp" DESC, id DESC,
    r42_product_brand DESC NULLS LAST, r42_product_name DESC NULLS LAST, r42_price DESC NULLS LAST) AS rn
  FROM product_info WHERE r42_product_id IS NOT NULL)
WHERE rn = 1
