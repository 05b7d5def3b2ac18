-- The newest logged version of each order.
SELECT order_id, user_id, restaurant_id, order_timestamp, status, total::DOUBLE AS total, platform,
       basket_size, change_id, count(*) OVER (PARTITION BY order_id) AS version_count
FROM (SELECT DISTINCT * FROM order_changes)
QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id)
