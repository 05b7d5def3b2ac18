-- The user dimension holds the staged users.
FROM ${stg_users}
