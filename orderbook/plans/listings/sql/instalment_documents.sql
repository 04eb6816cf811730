SELECT i.instalment_id, l.line_id, d.doc_id, d.doc_type
FROM instalments i
LEFT JOIN billing_lines l ON l.line_id = i.invoice_line_id
LEFT JOIN billing_docs d ON d.doc_id = l.doc_id
