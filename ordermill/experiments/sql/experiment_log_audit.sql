-- The faults in each user's records of an experiment.
WITH users AS (
    SELECT experiment_name, user_id,
           count(assignment_id) AS assignment_count, count(exposure_id) AS exposure_count,
           count(assignment_id) >= 2 AS repeated_assignment,
           count(DISTINCT variant) >= 2 AS conflicting_variants,
           least(count(variant), count(assigned_at)) < count(assignment_id)
               AS incomplete_assignment,
           count(assignment_id) = 0 AS exposed_unassigned,
           min(exposed_at) < min(assigned_at) AS exposed_early
    FROM (FROM experiment_assignments UNION ALL BY NAME FROM experiment_exposures)
    WHERE experiment_name IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT experiment_name, user_id, issue, assignment_count, exposure_count
FROM users UNPIVOT (applies FOR issue IN (
    repeated_assignment, conflicting_variants, incomplete_assignment, exposed_unassigned,
    exposed_early
))
WHERE applies
