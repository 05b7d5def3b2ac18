-- Unlisted spellings with the nearest alias. DuckDB counts edits in bytes; aliases are ASCII, so
-- any other character can stand in as '?'.
WITH unlisted AS (
    SELECT spelling, count(*) AS user_count
    FROM ${user_spellings} ANTI JOIN ${city_aliases} USING (spelling)
    WHERE spelling <> ''
    GROUP BY ALL
), distances AS (
    SELECT u.*, a.spelling AS candidate,
           levenshtein(regexp_replace(u.spelling, '[^ -~]', '?', 'g'), a.spelling) AS edits
    FROM unlisted u, ${city_aliases} a
)
SELECT spelling, user_count, if(edits <= 2, candidate, NULL) AS nearest_alias,
       if(edits <= 2, edits, NULL)::INT AS edit_distance
FROM distances
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edits, candidate) = 1
