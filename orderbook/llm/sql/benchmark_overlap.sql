WITH split AS (
    SELECT
        * EXCLUDE (text),
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
items AS (SELECT item_id, words, least(len(words), 10) AS size FROM split WHERE item_id IS NOT NULL AND len(words) > 0),
item_windows AS (
    SELECT
        item_id,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
    FROM items
),
document_windows AS (
    SELECT
        doc_id,
        size,
        unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
    FROM split, (SELECT DISTINCT size FROM items)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM document_windows
    JOIN item_windows USING (passage)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY ALL
