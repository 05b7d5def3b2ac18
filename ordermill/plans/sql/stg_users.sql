-- Users with their typed city mapped to its proper name.
SELECT user_id, signup_date, coalesce(known.city, 'Unknown') AS clean_city, acquisition_channel
FROM ${user_spellings} LEFT JOIN ${city_aliases} known USING (spelling)
