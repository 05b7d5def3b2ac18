-- Each arm's users who ordered, and those among them with an exposed order.
WITH users AS (
    SELECT exp_variant, user_id, max(is_exp_exposed) AS exposed FROM ${main_orders} GROUP BY ALL
)
SELECT exp_variant, count(*) AS total_assigned_users, sum(exposed)::BIGINT AS exposed_users,
       round_even(10000 * sum(exposed) / count(*), 0) / 100 AS exposure_rate_pct
FROM users
GROUP BY ALL
