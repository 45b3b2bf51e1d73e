-- Rows and distinct orders per payment method type and brand.
SELECT r42_payment_method_type, r42_payment_method_brand, count(*) AS rows, count(DISTINCT r42_order_id) AS orders
FROM conversion GROUP BY ALL
