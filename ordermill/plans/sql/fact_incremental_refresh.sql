-- The fact as a full rebuild from current orders, lines and users would give it.
SELECT item_id, order_id, product_id, user_id,
       strftime(order_timestamp, '%Y%m')::INT AS order_month, status, acquisition_channel,
       (quantity * price)::DOUBLE AS item_revenue, total::DOUBLE AS order_revenue
FROM ${current_lines}
JOIN ${current_orders} USING (order_id)
LEFT JOIN ${current_users} USING (user_id)
