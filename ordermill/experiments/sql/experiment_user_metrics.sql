-- Participants' completed orders, summed per user and exposure.
SELECT user_id, is_exp_exposed, exp_variant, count(*) AS completed_orders,
       sum(multi_item)::BIGINT AS multi_item_orders, sum(units)::BIGINT AS total_item_quantity,
       sum(amount)::DOUBLE AS total_spend
FROM ${main_orders}
WHERE status = 'completed'
GROUP BY ALL
