-- The users that a load accepts.
FROM app_users WHERE COLUMNS(* EXCLUDE city) IS NOT NULL
