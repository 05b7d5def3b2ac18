-- Each arm's spend, and its spend adjusted for that before assignment.
WITH users AS (
    SELECT variant, spend,
           coalesce(covar_pop(prior_spend, spend) OVER ()
               / nullif(var_pop(prior_spend) OVER (), 0), 0) AS theta,
           spend - theta * (prior_spend - avg(prior_spend) OVER ()) AS adjusted
    FROM ${user_outcomes}
    WHERE experiment_name = 'exp_main'
)
SELECT variant AS exp_variant, count(*) AS user_count, theta, avg(spend) AS mean_spend,
       var_samp(spend) AS spend_variance, avg(adjusted) AS adjusted_mean,
       var_samp(adjusted) AS adjusted_variance
FROM users
GROUP BY ALL
