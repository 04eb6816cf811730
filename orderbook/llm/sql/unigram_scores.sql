-- Expects the documents with a column held_out.
WITH tokens AS (
    SELECT
        doc_id,
        held_out,
        unnest(list_append(
            regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'
            ),
            ' end'
        )) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(uses)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(uses) AS n_known,
    train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens
LEFT JOIN counts USING (token), totals
GROUP BY ALL
