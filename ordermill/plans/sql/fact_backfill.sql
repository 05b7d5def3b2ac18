-- The fact's months; the first run writes the older half of them.
WITH months AS (
    SELECT strftime(order_timestamp, '%Y%m')::INT AS order_month, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS user_count,
           coalesce(sum(quantity * price), 0)::DOUBLE AS item_revenue
    FROM order_items JOIN food_orders USING (order_id)
    GROUP BY ALL
)
SELECT order_month,
       if(row_number() OVER (ORDER BY order_month NULLS LAST) * 2 <= count(*) OVER (), 1, 2)
           AS written_in_run,
       * EXCLUDE (order_month)
FROM months
