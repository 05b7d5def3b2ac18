-- The percentage of sold orders with several products.
SELECT round_even(10000 * sum((distinct_products > 1)::INT) / count(*), 0) / 100
           AS cross_sell_rate_pct
FROM ${order_breadth}
