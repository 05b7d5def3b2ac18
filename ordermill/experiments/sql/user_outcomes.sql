-- What participants with a dated assignment did before it, and spent from then on.
WITH orders AS (
    SELECT *, order_timestamp < assigned_at AS is_prior, status = 'completed' AS is_completed
    FROM ${participants} LEFT JOIN food_orders USING (user_id)
    WHERE assigned_at IS NOT NULL
)
SELECT experiment_name, variant, user_id,
       coalesce(sum(total) FILTER (is_completed AND NOT is_prior), 0) AS spend,
       coalesce(sum(total) FILTER (is_completed AND is_prior), 0) AS prior_spend,
       count(*) FILTER (is_completed AND is_prior) AS prior_orders,
       count(*) FILTER (status = 'cancelled' AND is_prior) AS prior_cancellations
FROM orders
GROUP BY ALL
