-- All subsets of two to four products of every basket, kept if five baskets have them.
WITH RECURSIVE held AS (FROM ${basket_products}),
subsets AS (
    SELECT order_id, [product_id] AS ids FROM held
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM subsets JOIN held USING (order_id)
    WHERE product_id > ids[-1] AND len(ids) < 4
)
SELECT ids[1] AS product_1, ids[2] AS product_2, ids[3] AS product_3, ids[4] AS product_4,
       len(ids)::INT AS set_size, count(*) AS order_count
FROM subsets
WHERE len(ids) >= 2
GROUP BY ids
HAVING order_count >= 5
