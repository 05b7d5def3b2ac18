-- Each arm's multi-item rate with a standard error clustered by user.
WITH users AS (
    SELECT exp_variant, count(*) AS n, sum(multi_item) AS m,
           sum(sum(multi_item)) OVER arm / sum(count(*)) OVER arm AS r
    FROM ${exposed_sales}
    GROUP BY exp_variant, user_id
    WINDOW arm AS (PARTITION BY exp_variant)
), arms AS (
    SELECT exp_variant, count(*) AS user_count, r AS multi_item_rate,
           sqrt(count(*) / nullif(count(*) - 1, 0) * sum(pow(m - r * n, 2))) / sum(n) AS std_error
    FROM users
    GROUP BY ALL
)
SELECT v.*,
       (v.multi_item_rate - c.multi_item_rate)
           / nullif(sqrt(pow(v.std_error, 2) + pow(c.std_error, 2)), 0) AS z
FROM arms v LEFT JOIN arms c ON c.exp_variant = 'control' AND v.exp_variant <> 'control'
