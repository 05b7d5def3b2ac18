-- Users whose earliest assignment has a variant, with their first exposure.
FROM ${first_assignments} LEFT JOIN ${first_exposures} USING (experiment_name, user_id)
WHERE variant IS NOT NULL
