-- Rows loaded and set aside, per table and reason.
SELECT table_name, outcome, count(*) AS row_count, min(key) AS min_key, max(key) AS max_key
FROM ${row_outcomes}
GROUP BY ALL
