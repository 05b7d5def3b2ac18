-- Buyers and revenue of the periods that end with each day.
WITH days AS (SELECT DISTINCT order_date AS last_day FROM ${purchases}),
periods AS (
    SELECT *, last_day - order_date AS age
    FROM days JOIN ${purchases} ON order_date BETWEEN last_day - 27 AND last_day
)
SELECT last_day AS order_date,
       count(DISTINCT user_id) FILTER (age = 0) AS buyers_1d,
       count(DISTINCT user_id) FILTER (age < 7) AS buyers_7d,
       count(DISTINCT user_id) AS buyers_28d,
       (sum(amount) FILTER (age < 7))::DOUBLE AS revenue_7d, sum(amount)::DOUBLE AS revenue_28d
FROM periods
GROUP BY last_day
