-- Both directions of every pair of products that share an order.
SELECT a.product_id, b.product_id AS addon_id, count(*) AS pair_orders
FROM ${basket_products} a JOIN ${basket_products} b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
