-- Each line's newest change, or else its row in the extract.
FROM (FROM order_items UNION ALL BY NAME FROM order_item_changes)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY change_id DESC NULLS LAST) = 1
