-- Exposures with a user, an experiment and a time.
FROM experiment_exposures
WHERE COLUMNS(*) IS NOT NULL
