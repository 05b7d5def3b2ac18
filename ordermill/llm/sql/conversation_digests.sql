WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations
), numbered AS (
    SELECT
        *,
        row_number() OVER in_order - 1 AS place,
        coalesce(lag(role) OVER in_order || '>', '') || role AS step,
        length(
            replace(replace(replace(replace(
                role || chr(10) || text,
                '\', '\0'), '### ', '\1'), ':<turn>', '\2'), '</turn>', '\3')
        ) - 1 + length('### :<turn></turn>') AS chars
    FROM turns
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), gathered AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS spoken,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS trained,
        sum(chars)::BIGINT AS formatted_chars,
        min(place) FILTER (
            step NOT IN (
                'system', 'user', 'system>user', 'user>assistant', 'assistant>user',
                'assistant>tool', 'tool>assistant', 'tool>tool'
            )
        ) AS first_violation,
        arg_max(role, place) = 'assistant' AS complete
    FROM numbered
    GROUP BY conv_id
)
SELECT
    conv_id,
    n_turns,
    sha256(spoken) AS turns_sha256,
    length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256,
    formatted_chars,
    first_violation,
    complete
FROM gathered
