-- The Mann-Whitney test, from the sum of the treatment users' average ranks.
WITH ranked AS (
    SELECT variant, count(*) OVER (PARTITION BY spend) AS tied,
           rank() OVER (ORDER BY spend) + (tied - 1) / 2 AS place
    FROM ${user_outcomes}
    WHERE experiment_name = 'exp_main' AND variant IN ('treatment', 'control')
), totals AS (
    SELECT count(*) FILTER (variant = 'treatment') AS a, count(*) - a AS b, count(*) AS n,
           coalesce(sum(place) FILTER (variant = 'treatment'), 0) - a * (a + 1) / 2 AS u_stat,
           sum(tied * tied - 1) AS ties
    FROM ranked
)
SELECT a AS treatment_users, b AS control_users, u_stat,
       (u_stat - a * b / 2) / nullif(sqrt(a * b / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))), 0)
           AS z
FROM totals
