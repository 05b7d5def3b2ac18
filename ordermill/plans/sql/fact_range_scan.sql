-- The sold lines of one time range.
SELECT item_id, order_id, product_id, user_id, order_timestamp,
       (quantity * price)::DOUBLE AS item_revenue
FROM ${sold_lines}
WHERE order_timestamp >= '2024-03-15 00:00:00' AND order_timestamp < '2024-05-10 12:00:00'
