-- Exact percentiles of each arm's exposed completed orders.
WITH ranked AS (
    SELECT exp_variant, total, count(*) OVER (PARTITION BY exp_variant) AS order_count,
           row_number() OVER (PARTITION BY exp_variant ORDER BY total) AS place
    FROM ${enrolled_orders}
    WHERE experiment_name = 'exp_main' AND is_exp_exposed = 1 AND status = 'completed'
        AND total IS NOT NULL
), picked AS (
    FROM ranked JOIN (VALUES (10), (25), (50), (75), (90), (99)) wanted(percentile)
        ON place = (percentile * order_count + 99) // 100
)
SELECT v.exp_variant, percentile, v.order_count, v.total::DOUBLE AS order_value,
       (v.total - c.total)::DOUBLE AS value_diff
FROM picked v LEFT JOIN (FROM picked WHERE exp_variant = 'control') c USING (percentile)
