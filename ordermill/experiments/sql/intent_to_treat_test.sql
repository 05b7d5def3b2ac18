-- Welch's t for each arm's spend per assigned user.
WITH arms AS (
    SELECT experiment_name, variant, count(*) AS users, avg(spend) AS mean,
           var_samp(spend) AS spread
    FROM ${user_outcomes}
    GROUP BY ALL
)
SELECT experiment_name, v.variant, v.users AS variant_users, c.users AS control_users,
       v.mean AS variant_mean, c.mean AS control_mean,
       sqrt(v.spread / v.users + c.spread / c.users) AS std_error,
       (v.mean - c.mean) / nullif(std_error, 0) AS t_stat
FROM arms v JOIN arms c USING (experiment_name)
WHERE c.variant = 'control' AND v.variant <> 'control'
