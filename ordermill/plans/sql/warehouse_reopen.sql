-- Each month's orders, lines and revenue in the layers of a refreshed warehouse.
WITH lines AS (
    SELECT order_id, count(*) AS lines, sum(quantity * price) AS revenue
    FROM ${landed_lines}
    GROUP BY order_id
)
SELECT strftime(order_timestamp, '%Y%m')::INT AS order_month,
       count(total) AS raw_orders,
       coalesce(sum(total), 0)::DOUBLE AS raw_revenue,
       coalesce(sum(lines), 0)::BIGINT AS staged_lines,
       coalesce(sum(revenue), 0)::DOUBLE AS staged_revenue,
       coalesce(sum(lines) FILTER (total IS NOT NULL), 0)::BIGINT AS fact_lines,
       coalesce(sum(revenue) FILTER (total IS NOT NULL), 0)::DOUBLE AS fact_revenue,
       count(lines) FILTER (total IS NOT NULL) AS fact_orders,
       count(DISTINCT user_id) FILTER (lines > 0 AND signup_date IS NOT NULL) AS known_users
FROM ${landed_orders} FULL JOIN lines USING (order_id) LEFT JOIN ${landed_users} USING (user_id)
GROUP BY ALL
