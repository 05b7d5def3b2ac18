-- The hours, starting at any quarter, in which a restaurant has three or more orders.
SELECT restaurant_id,
       time_bucket(INTERVAL 15 MINUTE, order_timestamp) - to_minutes(minutes_earlier)
           AS window_start,
       count(*) AS order_count, count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       coalesce(sum(total) FILTER (status = 'completed'), 0)::DOUBLE AS revenue
FROM food_orders, (VALUES (0), (15), (30), (45)) starts(minutes_earlier)
WHERE restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY ALL
HAVING order_count >= 3
