-- Pairs in three or more baskets, with confidence and lift.
WITH held AS (FROM ${basket_products}),
supports AS (SELECT product_id AS id, count(*) AS orders FROM held GROUP BY ALL)
SELECT links.*, pair_orders / p.orders AS confidence,
       confidence / (a.orders / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM ${product_links} links JOIN supports p ON p.id = product_id JOIN supports a ON a.id = addon_id
WHERE pair_orders >= 3
