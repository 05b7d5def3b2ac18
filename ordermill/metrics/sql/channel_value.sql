-- What each channel's users did in their first 30 days.
WITH users AS (
    SELECT u.user_id, acquisition_channel, count(order_id) AS orders, sum(amount) AS spend,
           min(epoch_us(order_timestamp) - epoch_us(signup_date)) / 3.6e9 AS hours_to_first
    FROM app_users u LEFT JOIN ${purchases} p ON p.user_id = u.user_id
        AND order_timestamp >= signup_date AND order_timestamp < signup_date + INTERVAL 30 DAY
    WHERE signup_date < '2024-06-01'
    GROUP BY ALL
)
SELECT acquisition_channel, count(*) AS user_count, count(*) FILTER (orders >= 1) AS buyers,
       count(*) FILTER (orders >= 2) AS repeat_buyers,
       coalesce(sum(spend), 0)::DOUBLE / count(*) AS revenue_per_user,
       median(hours_to_first) AS median_hours_to_first
FROM users
GROUP BY ALL
