-- Users per arm for 80% power, from each channel's spend in June.
WITH june AS (
    SELECT user_id, sum(amount) AS spend
    FROM ${purchases}
    WHERE order_date BETWEEN '2024-06-01' AND '2024-06-30'
    GROUP BY ALL
)
SELECT acquisition_channel, lift_pct, count(*) AS user_count, avg(coalesce(spend, 0)) AS mean_spend,
       var_samp(coalesce(spend, 0)) AS spend_variance,
       if(mean_spend > 0,
          ceil(2 * pow(2.8016, 2) * spend_variance / pow(mean_spend * lift_pct / 100, 2)),
          NULL)::BIGINT AS users_per_arm
FROM app_users LEFT JOIN june USING (user_id), (VALUES (2), (5), (10)) lifts(lift_pct)
WHERE signup_date < '2024-06-01'
GROUP BY acquisition_channel, lift_pct
