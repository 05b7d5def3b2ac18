-- The final state of each logged line whose order is logged too.
SELECT item_id, order_id, product_id, name AS product_name, user_id, order_timestamp, status,
       (quantity * l.price)::DOUBLE AS item_revenue
FROM ${current_lines} l
JOIN ${current_orders} o USING (order_id)
LEFT JOIN products USING (product_id)
WHERE l.change_id IS NOT NULL AND o.change_id IS NOT NULL
