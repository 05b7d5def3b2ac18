-- Each user's row in the extract and their distinct changes, with the city cleaned.
WITH states AS (FROM app_users UNION BY NAME FROM user_changes)
SELECT states.*, coalesce(known.city, 'Unknown') AS clean_city
FROM states LEFT JOIN ${city_aliases} known ON known.spelling
    = translate(trim(states.city, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
