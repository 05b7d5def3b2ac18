-- The order lines that a load accepts.
FROM order_items WHERE COLUMNS(*) IS NOT NULL
