-- Each order's header next to what its lines give.
SELECT order_id, coalesce(revenue, 0)::DOUBLE AS total, coalesce(lines, 0)::INT AS basket_size,
       o.total::DOUBLE AS stored_total, o.basket_size AS stored_basket_size,
       coalesce(o.total = coalesce(revenue, 0) AND o.basket_size = coalesce(lines, 0), false)
           AS is_consistent
FROM food_orders o LEFT JOIN ${line_totals} USING (order_id)
