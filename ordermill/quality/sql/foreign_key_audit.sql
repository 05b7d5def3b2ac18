-- Null and dangling values of each foreign key.
WITH foreign_keys(child_table, child_column, parent_table) AS (
    VALUES ('products', 'restaurant_id', 'restaurants'),
           ('food_orders', 'restaurant_id', 'restaurants'),
           ('food_orders', 'user_id', 'app_users'),
           ('order_items', 'order_id', 'food_orders'),
           ('order_items', 'product_id', 'products'),
           ('experiment_assignments', 'user_id', 'app_users'),
           ('experiment_exposures', 'user_id', 'app_users')
), children(child_table, child_column, id) AS (
    SELECT 'products', 'restaurant_id', restaurant_id FROM products
    UNION ALL SELECT 'food_orders', 'restaurant_id', restaurant_id FROM food_orders
    UNION ALL SELECT 'food_orders', 'user_id', user_id FROM food_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'experiment_assignments', 'user_id', user_id FROM experiment_assignments
    UNION ALL SELECT 'experiment_exposures', 'user_id', user_id FROM experiment_exposures
), parents(parent_table, id) AS (
    SELECT 'restaurants', restaurant_id FROM restaurants
    UNION ALL SELECT 'app_users', user_id FROM app_users
    UNION ALL SELECT 'food_orders', order_id FROM food_orders
    UNION ALL SELECT 'products', product_id FROM products
), checked AS (
    SELECT foreign_keys.*, c.child_table IS NOT NULL AS is_row, c.id,
           if(p.id IS NULL, c.id, NULL) AS orphan
    FROM foreign_keys
    LEFT JOIN children c USING (child_table, child_column)
    LEFT JOIN parents p USING (parent_table, id)
)
SELECT child_table, child_column, parent_table, count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND id IS NULL) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys, min(orphan) AS min_orphan_key
FROM checked
GROUP BY ALL
