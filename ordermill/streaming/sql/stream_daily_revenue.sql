-- Orders whose final status is completed, and their totals, by day.
SELECT order_timestamp::DATE AS order_date, count(*) AS completed_orders,
       coalesce(sum(total), 0)::DOUBLE AS total_revenue,
       round_even((100 * coalesce(sum(total), 0))::DOUBLE / count(*), 0) / 100 AS avg_order_value
FROM ${current_orders}
WHERE status = 'completed'
GROUP BY ALL
