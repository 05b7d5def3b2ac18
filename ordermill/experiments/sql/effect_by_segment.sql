-- Each arm's exposed sales within every segment of three dimensions.
WITH sales AS (
    SELECT exp_variant, user_id, multi_item, amount, platform, acquisition_channel,
           category AS restaurant_category
    FROM ${exposed_sales}
    LEFT JOIN app_users USING (user_id)
    LEFT JOIN restaurants USING (restaurant_id)
), cells AS (
    SELECT dimension, segment, exp_variant, count(*) AS order_count,
           count(DISTINCT user_id) AS user_count, avg(multi_item) AS multi_item_rate,
           sum(amount)::DOUBLE / count(DISTINCT user_id) AS revenue_per_user
    FROM sales UNPIVOT INCLUDE NULLS (
        segment FOR dimension IN (platform, acquisition_channel, restaurant_category)
    )
    GROUP BY ALL
)
SELECT v.*, v.multi_item_rate - c.multi_item_rate AS rate_diff
FROM cells v LEFT JOIN cells c ON c.exp_variant = 'control'
    AND c.dimension = v.dimension AND c.segment IS NOT DISTINCT FROM v.segment
