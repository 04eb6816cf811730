-- uses: live_instalments
SELECT i.*, d.doc_id AS invoice_id
FROM live_instalments i
JOIN billing_lines l ON l.line_id = i.invoice_line_id
JOIN billing_docs d USING (doc_id)
WHERE coalesce(d.doc_type, 1400004) IN (1400004, 1400049)
