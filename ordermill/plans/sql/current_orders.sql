-- Each order's newest change, or else its row in the extract.
FROM (FROM food_orders UNION ALL BY NAME FROM order_changes)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
