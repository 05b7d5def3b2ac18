-- Orders and different products of each buyer.
SELECT user_id, count(DISTINCT order_id) AS completed_orders,
       count(DISTINCT product_id) AS distinct_products_purchased
FROM ${sold_lines}
GROUP BY ALL
