-- Each line change once.
SELECT DISTINCT change_id, changed_at::DATE AS change_date, changed_at, item_id, order_id,
       product_id, quantity, price::DOUBLE AS price
FROM order_item_changes
