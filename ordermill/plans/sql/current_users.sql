-- Each user's newest change, or else their row in the extract.
FROM ${user_states}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC NULLS LAST) = 1
