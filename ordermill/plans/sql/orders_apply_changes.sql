-- The orders table with all changes applied.
SELECT order_id, user_id, restaurant_id, order_timestamp, status, total::DOUBLE AS total, platform,
       basket_size, change_id AS last_change_id
FROM ${current_orders}
