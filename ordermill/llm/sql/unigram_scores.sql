WITH tokens AS (
    SELECT
        doc_id,
        unnest(list_append(regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ), ' end')) AS word
    FROM documents
), counts AS (
    SELECT word, count(*) AS uses FROM tokens GROUP BY word
), shares AS (
    SELECT *, sum(uses) OVER () AS train_tokens, sum(uses + 1) OVER () + 1 AS total FROM counts
)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(uses) AS n_known,
    max(train_tokens)::BIGINT AS train_tokens,
    round(sum(log10((uses + 1) / total)), 4) AS base_score
FROM tokens JOIN shares USING (word)
GROUP BY doc_id
