-- The changes whose status differs from that of the order's state before.
WITH moves AS (
    SELECT *, lag(status) OVER states AS from_status
    FROM (FROM food_orders UNION BY NAME FROM order_changes)
    WINDOW states AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
    QUALIFY row_number() OVER states > 1 AND status IS DISTINCT FROM from_status
)
SELECT from_status, status AS to_status, count(*) AS transition_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(total), 0)::DOUBLE AS amount,
       avg(epoch_us(changed_at) - epoch_us(order_timestamp)) / 1e6 AS avg_seconds_since_order
FROM moves
GROUP BY ALL
