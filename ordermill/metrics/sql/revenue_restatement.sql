-- The days whose figures differ between the extracts and the current rows.
WITH states AS (
    SELECT false AS is_after, * FROM order_items JOIN food_orders USING (order_id)
    UNION ALL BY NAME
    SELECT true AS is_after, order_id, order_timestamp, status, quantity, price
    FROM ${current_lines} JOIN ${current_orders} USING (order_id)
), days AS (
    SELECT order_timestamp::DATE AS order_date,
           count(DISTINCT order_id) FILTER (NOT is_after) AS orders_before,
           count(DISTINCT order_id) FILTER (is_after) AS orders_after,
           coalesce(sum(quantity * price) FILTER (NOT is_after), 0) AS published,
           coalesce(sum(quantity * price) FILTER (is_after), 0) AS restated
    FROM states
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT order_date, orders_before, orders_after, published::DOUBLE AS revenue_before,
       restated::DOUBLE AS revenue_after, (restated - published)::DOUBLE AS revenue_delta
FROM days
WHERE orders_before <> orders_after OR published <> restated
