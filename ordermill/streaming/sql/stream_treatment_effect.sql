-- Participants' completed orders by arm and exposure, by the orders' own size and total.
SELECT exp_variant, is_exp_exposed, count(DISTINCT user_id) AS sample_size,
       count(*) AS completed_orders, count(*) FILTER (basket_size >= 2) AS multi_item_orders,
       sum(amount)::DOUBLE AS total_spend
FROM ${enrolled_orders}
WHERE experiment_name = 'exp_main' AND status = 'completed'
GROUP BY ALL
