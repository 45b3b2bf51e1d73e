-- Per product: interactions and visitors against orders and buyers.
WITH i AS (SELECT r42_product_id, count(*) AS interactions, count(DISTINCT track_id) AS interacting_visitors
           FROM product_info WHERE r42_product_id IS NOT NULL GROUP BY 1),
b AS (SELECT r42_product_id, count(DISTINCT r42_order_id) AS orders, count(DISTINCT track_id) AS buyers
      FROM conversion WHERE r42_product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(i.r42_product_id, b.r42_product_id) AS r42_product_id, coalesce(interactions, 0) AS interactions,
  coalesce(interacting_visitors, 0) AS interacting_visitors, coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers
FROM i FULL OUTER JOIN b ON i.r42_product_id = b.r42_product_id
