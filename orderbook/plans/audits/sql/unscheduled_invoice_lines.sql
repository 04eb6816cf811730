-- uses: allocate_payment
SELECT l.line_id, d.doc_id AS invoice_id, d.structure_id, l.amount, p.paid_share
FROM billing_lines l
JOIN billing_docs d ON d.doc_id = l.doc_id
JOIN allocate_payment p ON p.line_id = l.line_id
WHERE d.doc_type = 1400004 AND NOT EXISTS (SELECT 1 FROM instalments i WHERE i.invoice_line_id = l.line_id)
