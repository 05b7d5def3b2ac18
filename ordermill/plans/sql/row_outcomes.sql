-- Every source row with its first null required column, or 'loaded'.
SELECT 'app_users' AS table_name, user_id AS key,
       if(acquisition_channel IS NULL, 'acquisition_channel', 'loaded') AS outcome
FROM app_users
UNION ALL
SELECT 'restaurants', restaurant_id,
       CASE WHEN name IS NULL THEN 'name' WHEN city IS NULL THEN 'city'
            WHEN category IS NULL THEN 'category' ELSE 'loaded' END
FROM restaurants
UNION ALL
SELECT 'products', product_id,
       CASE WHEN restaurant_id IS NULL THEN 'restaurant_id' WHEN name IS NULL THEN 'name'
            WHEN price IS NULL THEN 'price' ELSE 'loaded' END
FROM products
UNION ALL
SELECT 'food_orders', order_id,
       CASE WHEN user_id IS NULL THEN 'user_id' WHEN restaurant_id IS NULL THEN 'restaurant_id'
            WHEN order_timestamp IS NULL THEN 'order_timestamp' WHEN status IS NULL THEN 'status'
            WHEN total IS NULL THEN 'total' WHEN platform IS NULL THEN 'platform'
            WHEN basket_size IS NULL THEN 'basket_size' ELSE 'loaded' END
FROM food_orders
UNION ALL
SELECT 'order_items', item_id,
       CASE WHEN order_id IS NULL THEN 'order_id' WHEN product_id IS NULL THEN 'product_id'
            WHEN quantity IS NULL THEN 'quantity' WHEN price IS NULL THEN 'price' ELSE 'loaded' END
FROM order_items
UNION ALL
SELECT 'experiment_assignments', assignment_id,
       CASE WHEN user_id IS NULL THEN 'user_id' WHEN experiment_name IS NULL THEN 'experiment_name'
            WHEN variant IS NULL THEN 'variant' WHEN assigned_at IS NULL THEN 'assigned_at'
            ELSE 'loaded' END
FROM experiment_assignments
UNION ALL
SELECT 'experiment_exposures', exposure_id,
       CASE WHEN user_id IS NULL THEN 'user_id' WHEN experiment_name IS NULL THEN 'experiment_name'
            WHEN exposed_at IS NULL THEN 'exposed_at' ELSE 'loaded' END
FROM experiment_exposures
