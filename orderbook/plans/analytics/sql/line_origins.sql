-- Walks down from the origins; a line that is never reached is on a cycle or leads into one.
WITH RECURSIVE reached(line_id, origin_line_id, origin_doc_id, depth) AS (
    SELECT l.line_id, l.line_id, l.doc_id, 0
    FROM billing_lines l
    ANTI JOIN billing_lines s ON s.line_id = l.source_line_id
    UNION ALL
    SELECT l.line_id, r.origin_line_id, r.origin_doc_id, r.depth + 1
    FROM reached r
    JOIN billing_lines l ON l.source_line_id = r.line_id
)
SELECT line_id, origin_line_id, origin_doc_id, depth, depth IS NULL AS cyclic
FROM billing_lines
LEFT JOIN reached USING (line_id)
