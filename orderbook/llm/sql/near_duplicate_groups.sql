WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x
        JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reach
JOIN sizes USING (doc_id)
GROUP BY ALL
