-- Orders with the amount charged named order_revenue.
SELECT order_id, user_id, restaurant_id, order_timestamp, status, total::DOUBLE AS order_revenue,
       platform, basket_size
FROM food_orders
