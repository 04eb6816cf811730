SELECT l.line_id, l.doc_id, l.amount, l.source_line_id, s.doc_id AS source_doc_id, s.amount AS source_amount
FROM billing_lines l
LEFT JOIN billing_lines s ON s.line_id = l.source_line_id
WHERE l.source_line_id IS NOT NULL
