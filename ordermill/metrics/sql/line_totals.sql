-- What the lines of each order add up to.
SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * price), 0) AS revenue
FROM order_items
GROUP BY ALL
