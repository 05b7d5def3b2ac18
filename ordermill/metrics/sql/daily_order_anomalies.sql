-- Days that stand out from the same weekday of the four weeks before, on a full calendar.
WITH counts AS (
    SELECT restaurant_id, order_timestamp::DATE AS order_date, count(*) AS orders
    FROM food_orders
    WHERE status = 'completed' AND restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT restaurant_id, min(order_date) AS first_day, max(max(order_date)) OVER () AS last_day
    FROM counts
    GROUP BY restaurant_id
), calendar AS (
    SELECT restaurant_id,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS order_date
    FROM spans
), days AS (
    SELECT restaurant_id, order_date, coalesce(orders, 0) AS order_count
    FROM calendar LEFT JOIN counts USING (restaurant_id, order_date)
)
SELECT *,
       list_median([lag(order_count, 7, 0) OVER past, lag(order_count, 14, 0) OVER past,
                    lag(order_count, 21, 0) OVER past, lag(order_count, 28, 0) OVER past])
           AS baseline,
       if(order_count > baseline, 'spike', 'drop') AS direction
FROM days
WINDOW past AS (PARTITION BY restaurant_id ORDER BY order_date)
QUALIFY baseline >= 3 AND order_count NOT BETWEEN baseline / 2 AND baseline * 2
