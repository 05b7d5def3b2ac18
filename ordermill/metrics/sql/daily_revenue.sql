-- Sold orders and the revenue of their lines, by day.
SELECT order_timestamp::DATE AS order_date, count(*) AS completed_orders,
       sum(revenue)::DOUBLE AS total_revenue,
       round_even((sum(revenue) * 100)::DOUBLE / count(*), 0) / 100 AS avg_order_value
FROM food_orders JOIN ${line_totals} USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
