-- The different products in each sold order.
SELECT order_id, products AS distinct_products
FROM food_orders JOIN ${line_totals} USING (order_id)
WHERE status = 'completed'
