-- The ten products with the most revenue in each month and category.
WITH earners AS (
    SELECT order_month, category, product_id, sum(revenue) AS earned
    FROM ${sold_lines} LEFT JOIN restaurants USING (restaurant_id)
    WHERE product_id IS NOT NULL AND order_month IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category AS restaurant_category,
       (row_number() OVER best_first)::INT AS revenue_rank,
       product_id, name AS product_name, earned::DOUBLE AS total_revenue
FROM earners LEFT JOIN products USING (product_id)
WINDOW best_first AS (PARTITION BY order_month, category ORDER BY earned DESC, product_id)
QUALIFY revenue_rank <= 10
