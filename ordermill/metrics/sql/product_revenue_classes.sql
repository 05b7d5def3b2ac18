-- Products ranked by revenue and classed by the share that better ones hold.
WITH earners AS (
    SELECT product_id, sum(revenue) AS earned
    FROM ${sold_lines}
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    HAVING earned > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(earned) OVER best_first AS reached,
           sum(earned) OVER () AS overall
    FROM earners
    WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS total_revenue, revenue_rank,
       reached::DOUBLE / overall AS cumulative_share,
       CASE WHEN reached - earned < 0.80 * overall THEN 'A'
            WHEN reached - earned < 0.95 * overall THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
