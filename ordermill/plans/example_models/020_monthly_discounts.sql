-- What each restaurant gave away in each month by charging less than its menu price.
CREATE TABLE IF NOT EXISTS ${marts}.monthly_discounts (
    restaurant_id BIGINT,
    month_start DATE,
    charged DECIMAL(38, 2),
    discount DECIMAL(38, 2)
) USING parquet LOCATION '${root}/marts/monthly_discounts';

-- Lines are summed per product before the join; a best seller is then one row like any other.
WITH product_months AS (
    SELECT product_id,
           trunc(order_date, 'month') AS month_start,
           sum(quantity) AS units,
           sum(charged) AS charged
    FROM ${staging}.priced_lines
    GROUP BY ALL
)
INSERT OVERWRITE ${marts}.monthly_discounts
SELECT menu.restaurant_id, month_start, sum(charged), sum(units * menu.price - charged)
FROM product_months
JOIN ${raw}.products AS menu USING (product_id)
GROUP BY ALL;
