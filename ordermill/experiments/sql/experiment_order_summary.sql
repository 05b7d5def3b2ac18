-- Participants' completed orders.
SELECT order_id, user_id, exp_variant, is_exp_exposed, lines AS item_count,
       units AS total_item_quantity, total::DOUBLE AS order_total_spend
FROM ${main_orders}
WHERE status = 'completed'
