-- Sold lines by every subset of four dimensions.
SELECT grouping(order_month, category, platform, acquisition_channel)::INT AS rollup_mask,
       order_month, category AS restaurant_category, platform, acquisition_channel,
       count(DISTINCT order_id) AS completed_orders, count(DISTINCT user_id) AS buyers,
       sum(revenue)::DOUBLE AS total_revenue
FROM ${sold_lines} LEFT JOIN restaurants USING (restaurant_id) LEFT JOIN app_users USING (user_id)
GROUP BY CUBE (order_month, category, platform, acquisition_channel)
HAVING count(*) > 0
