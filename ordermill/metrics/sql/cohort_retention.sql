-- Buyers and revenue by sign-up month and months since.
WITH cohorts AS (
    SELECT *, strftime(signup_date, '%Y%m')::INT AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM app_users
)
SELECT cohort_month, date_diff('month', signup_date, order_timestamp)::INT AS month_offset,
       cohort_size, count(DISTINCT user_id) AS active_users,
       active_users / cohort_size AS retention_rate, sum(amount)::DOUBLE AS revenue
FROM cohorts JOIN ${purchases} USING (user_id)
WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
