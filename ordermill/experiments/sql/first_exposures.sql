-- Each user's earliest exposure to each experiment.
SELECT experiment_name, user_id, min(exposed_at) AS exposed_at
FROM experiment_exposures
GROUP BY ALL
