-- Order lines with their revenue.
SELECT * REPLACE (price::DOUBLE AS price), (quantity * order_items.price)::DOUBLE AS item_revenue
FROM order_items
