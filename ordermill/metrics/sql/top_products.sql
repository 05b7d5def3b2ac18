-- The ten products with the most revenue.
WITH earners AS (SELECT product_id, sum(revenue) AS earned FROM ${sold_lines} GROUP BY ALL)
SELECT product_id, name AS product_name, earned::DOUBLE AS total_revenue
FROM earners LEFT JOIN products USING (product_id)
ORDER BY earned DESC, product_id NULLS LAST
LIMIT 10
