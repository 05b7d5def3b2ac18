-- The pooled z of each arm's multi-item rate. DuckDB has no normal distribution, so the tail is
-- integrated by the midpoint rule.
WITH arms AS (
    SELECT exp_variant, count(DISTINCT user_id) AS users, avg(multi_item) AS rate
    FROM ${exposed_sales}
    GROUP BY ALL
), tests AS (
    SELECT v.exp_variant, c.users AS control_users, v.users AS variant_users,
           c.rate AS control_rate, v.rate AS variant_rate,
           (c.rate * c.users + v.rate * v.users) / (c.users + v.users) AS p,
           (v.rate - c.rate) / nullif(sqrt(p * (1 - p) * (1 / c.users + 1 / v.users)), 0) AS z
    FROM arms v JOIN arms c ON c.exp_variant = 'control' AND v.exp_variant <> 'control'
)
SELECT * EXCLUDE (p),
       round(sqrt(2 / pi()) * 1e-4
           * list_sum([exp(-pow(abs(z) + (i + 0.5) * 1e-4, 2) / 2) FOR i IN range(100000)]), 4)
           AS p_value
FROM tests
