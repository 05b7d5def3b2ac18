-- Each arm's exposed sales by full weeks since the user's first exposure.
WITH cells AS (
    SELECT exp_variant,
           ((epoch_us(order_timestamp) - epoch_us(exposed_at)) // 604800000000)::INT AS week_no,
           count(*) AS order_count, count(DISTINCT user_id) AS user_count,
           avg(multi_item) AS multi_item_rate
    FROM ${exposed_sales}
    GROUP BY ALL
)
SELECT v.*, v.multi_item_rate - c.multi_item_rate AS rate_diff
FROM cells v LEFT JOIN (FROM cells WHERE exp_variant = 'control') c USING (week_no)
