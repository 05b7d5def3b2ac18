-- The orders with lines of the main experiment's participants.
SELECT *, (lines >= 2)::INT AS multi_item
FROM ${enrolled_orders} JOIN ${line_totals} USING (order_id)
WHERE experiment_name = 'exp_main'
