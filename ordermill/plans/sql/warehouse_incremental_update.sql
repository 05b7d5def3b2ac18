-- Users and sales per channel after each load, as a rebuild from the valid rows would give them.
WITH loads(load_no, cutoff) AS (
    VALUES (0, TIMESTAMP '0001-01-01'), (1, TIMESTAMP '2024-07-03'),
           (2, TIMESTAMP '2024-07-06'), (3, TIMESTAMP '9999-12-31')
), users AS (
    FROM loads JOIN (
        FROM ${landed_users}
        UNION ALL BY NAME FROM user_changes WHERE COLUMNS(* EXCLUDE city) IS NOT NULL
    ) ON coalesce(received_at < cutoff, true)
    QUALIFY row_number() OVER (PARTITION BY load_no, user_id ORDER BY change_id DESC NULLS LAST) = 1
), orders AS (
    FROM loads JOIN (
        FROM ${landed_orders} UNION ALL BY NAME FROM order_changes WHERE COLUMNS(*) IS NOT NULL
    ) ON coalesce(received_at < cutoff, true)
    QUALIFY row_number() OVER (
        PARTITION BY load_no, order_id ORDER BY change_id DESC NULLS LAST
    ) = 1
), lines AS (
    FROM loads JOIN (
        FROM ${landed_lines} UNION ALL BY NAME FROM order_item_changes WHERE COLUMNS(*) IS NOT NULL
    ) ON coalesce(received_at < cutoff, true)
    QUALIFY row_number() OVER (PARTITION BY load_no, item_id ORDER BY change_id DESC NULLS LAST) = 1
), sales AS (
    SELECT load_no, order_id, user_id, total, count(item_id) AS lines, sum(quantity * price) AS sold
    FROM orders LEFT JOIN lines USING (load_no, order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT load_no, acquisition_channel,
       count(DISTINCT user_id) FILTER (signup_date IS NOT NULL) AS user_count,
       count(order_id) AS order_count,
       coalesce(sum(total), 0)::DOUBLE AS order_revenue,
       coalesce(sum(lines), 0)::BIGINT AS line_count,
       coalesce(sum(sold), 0)::DOUBLE AS item_revenue
FROM users FULL JOIN sales USING (load_no, user_id)
GROUP BY ALL
