-- Orders and lines by the user's city and the order's status.
SELECT clean_city, status, count(*) AS order_count,
       coalesce(sum(total), 0)::DOUBLE AS order_revenue,
       coalesce(sum(lines), 0)::BIGINT AS line_count,
       coalesce(sum(revenue), 0)::DOUBLE AS item_revenue
FROM food_orders LEFT JOIN ${line_totals} USING (order_id) LEFT JOIN ${stg_users} USING (user_id)
GROUP BY ALL
