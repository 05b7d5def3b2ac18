-- What each completed order holds of each product, with its day and the amount charged.
-- Lines are summed where the join has put them, so that they are shuffled only once.
-- Few lines merge, so the sums take much memory; the hint keeps Spark from coalescing their tasks.
CREATE OR REPLACE VIEW ${staging}.priced_lines AS
SELECT order_id,
       line.product_id,
       purchase.order_date,
       sum(line.quantity) AS quantity,
       sum(line.item_revenue) AS charged
FROM (
    SELECT /*+ REPARTITION(64, order_id) */ order_id, product_id, quantity, item_revenue
    FROM ${staging}.stg_order_items
) AS line
JOIN (
    SELECT order_id, CAST(order_timestamp AS DATE) AS order_date
    FROM ${staging}.stg_orders
    WHERE status = 'completed'
) AS purchase USING (order_id)
GROUP BY order_id, line.product_id, purchase.order_date;
