-- Ten iterations of weighted PageRank on the list of all links.
WITH RECURSIVE links AS (
    SELECT *, pair_orders / sum(pair_orders) OVER (PARTITION BY product_id) AS share
    FROM ${product_links}
), nodes AS (
    SELECT product_id, count(*) AS neighbour_count, count(*) OVER () AS n FROM links GROUP BY 1
), scores(iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, addon_id, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores JOIN links USING (product_id)
    WHERE iteration < 10
    GROUP BY iteration, addon_id, n
)
SELECT product_id, neighbour_count, score
FROM nodes JOIN scores USING (product_id)
WHERE iteration = 10
