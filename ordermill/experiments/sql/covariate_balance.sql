-- Means and standardized differences of what users did before assignment.
WITH names(covariate) AS (VALUES ('prior_orders'), ('prior_spend'), ('prior_cancellations')),
measured AS (
    SELECT covariate, if(variant = 'control', x, NULL) AS c, if(variant = 'treatment', x, NULL) AS t
    FROM ${user_outcomes}
    UNPIVOT (x FOR covariate IN (prior_orders, prior_spend, prior_cancellations))
    WHERE experiment_name = 'exp_main'
)
SELECT covariate, avg(c) AS control_mean, avg(t) AS treatment_mean,
       (avg(t) - avg(c)) / nullif(sqrt((var_samp(c) + var_samp(t)) / 2), 0) AS standardized_diff
FROM names LEFT JOIN measured USING (covariate)
GROUP BY ALL
