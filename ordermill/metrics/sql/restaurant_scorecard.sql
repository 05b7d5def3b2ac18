-- All orders of each restaurant, and the figures of its sold ones.
WITH placed AS (
    SELECT restaurant_id, count(order_id) AS order_count,
           count(*) FILTER (status IN ('cancelled', 'refunded')) AS failed_orders
    FROM restaurants LEFT JOIN food_orders USING (restaurant_id)
    GROUP BY ALL
), sold AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, user_id) AS orders_of_user
    FROM food_orders JOIN ${line_totals} USING (order_id)
    WHERE status = 'completed'
)
SELECT restaurant_id, order_count, failed_orders,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (orders_of_user >= 2) AS repeat_buyers,
       avg((products >= 2)::INT) AS cross_sell_rate
FROM placed LEFT JOIN sold USING (restaurant_id)
GROUP BY ALL
