-- The main experiment's completed orders with lines that were placed after an exposure.
FROM ${main_orders}
WHERE status = 'completed' AND is_exp_exposed = 1
