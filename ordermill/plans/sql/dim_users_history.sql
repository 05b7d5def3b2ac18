-- One version for each state of a user that differs from the one before.
WITH openings AS (
    SELECT *, coalesce(changed_at, signup_date) AS valid_from
    FROM ${user_states}
    WINDOW history AS (PARTITION BY user_id ORDER BY change_id NULLS FIRST)
    QUALIFY clean_city IS DISTINCT FROM lag(clean_city) OVER history
        OR acquisition_channel IS DISTINCT FROM lag(acquisition_channel) OVER history
)
SELECT user_id, (row_number() OVER history)::INT AS version_no, clean_city, acquisition_channel,
       valid_from, lead(valid_from) OVER history AS valid_to,
       lead(user_id) OVER history IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY user_id ORDER BY change_id NULLS FIRST)
