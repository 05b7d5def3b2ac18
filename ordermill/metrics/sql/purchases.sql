-- Completed orders of a known user at a known time, with a null total as amount 0.
SELECT *, order_timestamp::DATE AS order_date, coalesce(total, 0) AS amount
FROM food_orders
WHERE status = 'completed' AND user_id IS NOT NULL AND order_timestamp IS NOT NULL
