-- Rows and revenue of each relation of a warehouse that is built from the valid source rows.
WITH landed AS (FROM ${row_outcomes} WHERE outcome = 'loaded'),
orders AS (FROM food_orders JOIN landed ON table_name = 'food_orders' AND key = order_id),
lines AS (FROM order_items JOIN landed ON table_name = 'order_items' AND key = item_id),
contents(content, amount) AS (
    SELECT 'food_orders', total FROM orders
    UNION ALL SELECT 'order_items', quantity * price FROM lines
    UNION ALL SELECT 'fact', quantity * price FROM lines SEMI JOIN orders USING (order_id)
    UNION ALL SELECT table_name, NULL FROM landed
    WHERE table_name NOT IN ('food_orders', 'order_items')
), relations(relation_name, layer, holds) AS (
    VALUES ('app_users', 'raw', 'app_users'),
           ('restaurants', 'raw', 'restaurants'),
           ('products', 'raw', 'products'),
           ('food_orders', 'raw', 'food_orders'),
           ('order_items', 'raw', 'order_items'),
           ('experiment_assignments', 'raw', 'experiment_assignments'),
           ('experiment_exposures', 'raw', 'experiment_exposures'),
           ('stg_users', 'staging', 'app_users'),
           ('stg_orders', 'staging', 'food_orders'),
           ('stg_order_items', 'staging', 'order_items'),
           ('dim_users', 'marts', 'app_users'),
           ('fct_order_items', 'marts', 'fact')
)
SELECT relation_name, layer, count(content) AS row_count,
       if(holds IN ('food_orders', 'order_items', 'fact'), coalesce(sum(amount), 0)::DOUBLE, NULL)
           AS revenue
FROM relations LEFT JOIN contents ON content = holds
GROUP BY relation_name, layer, holds
