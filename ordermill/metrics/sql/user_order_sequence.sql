-- Each purchase within its user's history.
SELECT order_id, user_id, row_number() OVER history AS order_no,
       (epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER history)) // 1000000
           AS seconds_since_previous,
       (sum(amount) OVER history)::DOUBLE AS running_spend,
       if(restaurant_id IS NULL, NULL, row_number() OVER visits = 1) AS is_new_restaurant
FROM ${purchases}
WINDOW history AS (PARTITION BY user_id ORDER BY order_timestamp, order_id),
       visits AS (PARTITION BY user_id, restaurant_id ORDER BY order_timestamp, order_id)
