SELECT l.doc_id, max(i.due_ts) AS due_ts
FROM instalments i
JOIN billing_lines l ON l.line_id = i.invoice_line_id
GROUP BY l.doc_id
