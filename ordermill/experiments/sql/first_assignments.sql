-- Each user's earliest assignment to each experiment.
SELECT experiment_name, user_id, variant, assigned_at
FROM experiment_assignments
WHERE experiment_name IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY experiment_name, user_id ORDER BY assigned_at NULLS LAST, assignment_id
) = 1
