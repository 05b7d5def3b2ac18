-- The lines of completed orders, with revenue 0 where quantity or price is null.
SELECT *, coalesce(quantity * price, 0) AS revenue,
       strftime(order_timestamp, '%Y%m')::INT AS order_month
FROM order_items JOIN food_orders USING (order_id)
WHERE status = 'completed'
