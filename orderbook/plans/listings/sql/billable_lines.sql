SELECT l.line_id, d.doc_id AS invoice_id, d.doc_type
FROM billing_lines l
LEFT JOIN billing_docs d ON d.doc_id = l.doc_id
WHERE coalesce(d.doc_type, 1400004) IN (1400004, 1400049)
