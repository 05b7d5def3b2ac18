-- The user dimension with all changes applied.
SELECT user_id, signup_date, clean_city, acquisition_channel, change_id AS last_change_id
FROM ${current_users}
