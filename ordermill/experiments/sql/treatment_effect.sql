-- The three readout metrics by arm and exposure.
SELECT exp_variant, is_exp_exposed, count(DISTINCT user_id) AS sample_size,
       round_even(100 * count(*) / sample_size, 0) / 100 AS avg_orders_per_user,
       round_even(10000 * sum(multi_item) / count(*), 0) / 100 AS multi_item_order_pct,
       round_even((100 * sum(amount))::DOUBLE / sample_size, 0) / 100 AS avg_revenue_per_user
FROM ${main_orders}
WHERE status = 'completed'
GROUP BY exp_variant, is_exp_exposed
