-- Each arm's exposed sales up to each day on which it has one.
WITH sales AS (FROM ${exposed_sales}),
days AS (SELECT DISTINCT exp_variant, order_timestamp::DATE AS order_date FROM sales)
SELECT exp_variant, order_date, count(*) AS order_count, count(DISTINCT user_id) AS user_count,
       avg(multi_item) AS multi_item_rate,
       sum(amount)::DOUBLE / count(DISTINCT user_id) AS revenue_per_user
FROM days JOIN sales USING (exp_variant)
WHERE order_timestamp::DATE <= order_date
GROUP BY ALL
