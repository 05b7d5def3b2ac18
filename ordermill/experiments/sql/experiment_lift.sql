-- Each arm's metrics against control's, among exposed orders.
WITH arms AS (
    SELECT exp_variant, count(DISTINCT user_id) AS users, count(*) AS orders,
           sum(multi_item) AS multi_item_orders, sum(amount) AS spend
    FROM ${exposed_sales}
    GROUP BY ALL
), quotients(exp_variant, metric, top, bottom) AS (
    SELECT exp_variant, 'avg_revenue_per_user', spend, users FROM arms
    UNION ALL SELECT exp_variant, 'avg_orders_per_user', orders, users FROM arms
    UNION ALL SELECT exp_variant, 'multi_item_order_pct', 100 * multi_item_orders, orders FROM arms
)
SELECT v.exp_variant, metric, c.top::DOUBLE / c.bottom AS control_value,
       v.top::DOUBLE / v.bottom AS variant_value, variant_value - control_value AS abs_diff,
       round_even((1000000 * (v.top * c.bottom - c.top * v.bottom))::DOUBLE
           / nullif(100 * c.top * v.bottom, 0), 0) / 100 AS lift_pct
FROM quotients v JOIN quotients c USING (metric)
WHERE c.exp_variant = 'control' AND v.exp_variant <> 'control'
