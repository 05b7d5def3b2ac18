-- Every arm of every experiment, from assigned users to exposed sales.
WITH sales AS (FROM food_orders JOIN ${line_totals} USING (order_id) WHERE status = 'completed')
SELECT experiment_name, variant, count(DISTINCT p.user_id) AS assigned_users,
       count(DISTINCT p.user_id) FILTER (exposed_at IS NOT NULL) AS exposed_users,
       count(DISTINCT s.user_id) AS buyers, count(order_id) AS order_count,
       count(*) FILTER (lines >= 2) AS multi_item_orders, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM ${participants} p LEFT JOIN sales s ON s.user_id = p.user_id AND exposed_at <= order_timestamp
GROUP BY ALL
