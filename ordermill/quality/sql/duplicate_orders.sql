-- The later orders of each run of like orders that are at most two minutes apart.
WITH gaps AS (
    SELECT *, order_timestamp - lag(order_timestamp) OVER alike AS gap
    FROM food_orders
    WHERE COLUMNS(['user_id', 'restaurant_id', 'total', 'order_timestamp']) IS NOT NULL
    WINDOW alike AS (PARTITION BY user_id, restaurant_id, total ORDER BY order_timestamp, order_id)
), runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 120 SECOND) OVER alike AS run_no
    FROM gaps
    WINDOW alike AS (PARTITION BY user_id, restaurant_id, total ORDER BY order_timestamp, order_id)
)
SELECT order_id, user_id, status, first(order_id) OVER run AS first_order_id,
       (row_number() OVER run - 1)::INT AS repeat_no
FROM runs
WINDOW run AS (
    PARTITION BY user_id, restaurant_id, total, run_no ORDER BY order_timestamp, order_id
)
QUALIFY repeat_no > 0
