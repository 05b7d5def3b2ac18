-- Every line that has an order, with product, restaurant, user and experiment attributes.
WITH arms AS (FROM ${first_assignments} WHERE experiment_name = 'exp_main'),
first_views AS (FROM ${first_exposures} WHERE experiment_name = 'exp_main')
SELECT item_id, order_id, product_id, p.name AS product_name, r.category AS restaurant_category,
       user_id, clean_city AS user_city, acquisition_channel, o.restaurant_id, order_timestamp,
       status, platform, quantity, i.price::DOUBLE AS unit_price,
       (quantity * i.price)::DOUBLE AS item_revenue, total::DOUBLE AS order_revenue,
       variant AS exp_variant, assigned_at, exposed_at,
       coalesce(exposed_at <= order_timestamp, false)::INT AS is_exp_exposed
FROM food_orders o
LEFT JOIN ${stg_users} USING (user_id)
LEFT JOIN arms USING (user_id)
LEFT JOIN first_views USING (user_id)
LEFT JOIN restaurants r USING (restaurant_id)
JOIN order_items i USING (order_id)
LEFT JOIN products p USING (product_id)
