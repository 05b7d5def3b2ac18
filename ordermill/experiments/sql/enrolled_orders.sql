-- Participants' orders, once for each of their experiments.
SELECT *, variant AS exp_variant, coalesce(total, 0) AS amount,
       coalesce(exposed_at <= order_timestamp, false)::INT AS is_exp_exposed
FROM food_orders JOIN ${participants} USING (user_id)
