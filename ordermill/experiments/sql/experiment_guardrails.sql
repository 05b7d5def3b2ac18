-- Cancellations and refunds among each arm's exposed orders.
WITH arms AS (
    SELECT experiment_name, variant, count(*) AS order_count,
           count(*) FILTER (status = 'cancelled') / count(*) AS cancel_rate,
           count(*) FILTER (status = 'refunded') / count(*) AS refund_rate,
           sum(if(status IN ('cancelled', 'refunded'), amount, 0))::DOUBLE AS lost_revenue
    FROM ${enrolled_orders}
    WHERE is_exp_exposed = 1
    GROUP BY ALL
)
SELECT v.*, (v.cancel_rate + v.refund_rate) - (c.cancel_rate + c.refund_rate) AS failure_rate_diff
FROM arms v LEFT JOIN (FROM arms WHERE variant = 'control') c USING (experiment_name)
