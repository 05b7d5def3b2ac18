-- Scores from the share of buyers who are strictly worse.
WITH buyers AS (
    SELECT user_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(*) AS order_count, sum(amount) AS spent, count(*) OVER () AS everyone
    FROM ${purchases}
    GROUP BY user_id
)
SELECT user_id, recency_days, order_count, spent::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everyone)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // everyone)::INT AS spend_score
FROM buyers
